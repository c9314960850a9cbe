"""Hand-built pairs, one per situation, land where the decision cascade sends them."""

from __future__ import annotations

import collections

import pytest

from memberlink.plans import jobs
from memberlink.policy import AS_WRITTEN, GUARDED
from tests import scenario
from tests.duck import assert_same_rows, run_expected_script
from tests.test_whole_run import FRAMES


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return scenario.build().write(spark, str(tmp_path_factory.mktemp("scenario") / "tables"))


_RUNS = {}


def _run(spark, root, policy=AS_WRITTEN):
    """One lazily built run per policy, shared by the tests of this module."""
    if (root, policy.name) not in _RUNS:
        _RUNS[(root, policy.name)] = jobs.run(spark, root, policy)
    return _RUNS[(root, policy.name)]


def _outcomes(run) -> dict[int, set[str]]:
    found = collections.defaultdict(set)
    for row in run.outcomes.collect():
        assert row["match_id"] == row["link_id"] + 1
        found[row["link_id"]].add(row["outcome"])
    return dict(found)


@pytest.mark.parametrize("policy,expected", [(AS_WRITTEN, scenario.AS_WRITTEN_OUTCOMES),
                                             (GUARDED, scenario.GUARDED_OUTCOMES)])
def test_outcomes(spark, root, policy, expected):
    assert _outcomes(_run(spark, root, policy)) == expected


def test_evidence_values(spark, root):
    run = _run(spark, root)
    evidence = {(r["link_id"], r["stage"], r["reason"], r["attr"]) for r in run.evidence_all.collect()}
    assert (10, "pass1", "ssn", "111223333") in evidence
    assert (20, "claims", "claim_npi", "5550000001") in evidence
    assert (30, "pcp", "pcp_npi", "5550000002") in evidence
    assert (60, "pcp", "pcp_npi", "5550000004") in evidence
    assert (70, "medicare", "dup_medicare", "Multiple Medicare Active Plan Records") in evidence
    assert (80, "coverage", "dup_coverage", "DUP COVERAGE Same Client") in evidence
    assert (90, "rx", "rx_npi", "5550000005") in evidence
    assert (100, "pass1", "zip", None) in evidence
    assert (110, "pass2", "ssn", "  ") in evidence
    assert (130, "pass2", "email", "kim@x.test") in evidence
    assert (140, "rx", "rx_npi", "") in evidence
    # The backup source is never read.
    assert run.variants.filter("ssn = '000111222'").count() == 0


def test_null_zip_match_is_a_merge_row_with_no_values(spark, root):
    merge = {r["link_id"]: r for r in _run(spark, root).merge.collect()}
    reasons = ["ssn", "phone", "email", "subscriber", "hicn", "zip", "claim_npi", "pcp_npi"]
    assert all(merge[100][c] is None for c in reasons)


def test_guarded_prescribers_need_an_npi(spark, root):
    rx = {r["link_id"] for r in _run(spark, root, GUARDED).rx_evidence.collect()}
    assert rx == {90}


def test_queue_rejects(spark, root):
    rejects = {r["link_id"]: r["problem"] for r in jobs.queue_rejects(spark, root).collect()}
    assert rejects == {200: "linked_missing", 210: "matched_null", 220: "matched_missing"}


@pytest.mark.parametrize("config,policy,switches", [("as_written", AS_WRITTEN, {}),
                                                    ("guarded", GUARDED, {"guarded": True})])
def test_every_frame_matches_expected(spark, root, config, policy, switches):
    run = _run(spark, root, policy)
    con = run_expected_script(root, [tuple(r) for r in run.dictionary.collect()], **switches)
    for frame, view in FRAMES.items():
        assert_same_rows(getattr(run, frame), con, view)


def test_conflicting_decisions(spark, root):
    written = {(r["link_id"], r["outcomes"]) for r in _run(spark, root).conflicting_decisions().collect()}
    assert written == {(60, "delete,merge")}
    assert _run(spark, root, GUARDED).conflicting_decisions().count() == 0
