"""Expected-result SQL for the jobs whose results plain SQL can state.

Each ``sql/<job>.sql`` file is DuckDB SQL over the tables registered as views
under their own names. Jobs that need phonetic codes have no such file:
DuckDB has no Double Metaphone.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of job name to its expected-result SQL."""
    folder = resources.files("memberlink.plans") / "sql"
    return {entry.name[:-4]: entry.read_text() for entry in sorted(folder.iterdir(), key=lambda e: e.name)
            if entry.name.endswith(".sql")}
