"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and, when present, the small ``odd`` copy with nulls
and repeated rows). It has no default.
"""

from __future__ import annotations

import os

import pytest

from memberlink.session import build_session


def data_dir(name: str) -> str:
    """Path of one table folder under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def table_folders() -> list[str]:
    """The smallest scale plus the odd-rows copy when it exists."""
    folders = [data_dir("sf0.001")]
    if os.path.isdir(data_dir("odd")):
        folders.append(data_dir("odd"))
    return folders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("spark-work")
    session = build_session("local[*]", "memberlink-tests",
                            {"spark.sql.shuffle.partitions": "8",
                             "spark.default.parallelism": "8",
                             "spark.checkpoint.dir": str(work / "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
