"""Run settings: the matching policy and the constants of the decision cascade."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Policy:
    """How strictly rules match, and the fixed constants of a run.

    ``as_written`` (the default) reproduces the established behaviour: rule keys
    other than the matched value compare NULL equal to NULL, the second pass
    accepts blank values, its phone rule reads the unexpanded second side, and
    primary-care matches stay in the cascade until the lists are written.

    ``guarded`` never matches on a missing or blank value, expands both sides in
    the second pass and removes primary-care matches at once, so every queued
    pair gets exactly one outcome.
    """

    name: str = "as_written"
    null_keys_match: bool = True
    blank_guard_pass1: bool = True
    blank_guard_pass2: bool = False
    blank_guard_all_values: bool = False
    pass2_phone_uses_original: bool = True
    pcp_leaves_at_once: bool = False
    blank_prescriber_matches: bool = True
    audits_one_orientation: bool = False
    # Reading options that are independent of the policy.
    pcp_left: str = "claims"
    retired_sides: str = "either"
    medicare_cross_tenant_only: bool = False
    # Constants of the cascade.
    lookback_years: int = 1
    min_claim_lines: int = 2
    placeholder_prefix: str = "DMY"
    retired_tenants: tuple[str, ...] = ("1",)
    medicare_lob_id: int = 1
    source_pattern: str = r"%\_ODS"

    def with_options(self, **changes) -> "Policy":
        return replace(self, **changes)


AS_WRITTEN = Policy()
GUARDED = Policy(name="guarded", null_keys_match=False, blank_guard_pass1=True,
                 blank_guard_pass2=True, blank_guard_all_values=True,
                 pass2_phone_uses_original=False, pcp_leaves_at_once=True,
                 blank_prescriber_matches=False, audits_one_orientation=True)

# The run time used by the bundled jobs when none is given.
DEFAULT_AS_OF = dt.datetime(2026, 10, 1, 12, 0, 0)


def as_of_bounds(as_of: dt.datetime) -> tuple[dt.date, dt.date]:
    """Dates that bracket ``as_of`` when spans are compared at midnight.

    A span [eff_date, term_date] taken at midnight contains ``as_of`` exactly
    when ``eff_date <= first`` and ``term_date >= last``; written on plain
    dates, the test reaches the Parquet scan as a pushed filter.
    """
    day = as_of.date()
    at_midnight = as_of == dt.datetime.combine(day, dt.time())
    return day, (day if at_midnight else day + dt.timedelta(days=1))
