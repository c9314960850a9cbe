"""Every frame of a whole run agrees with the rule-by-rule expected-result script in DuckDB.

The expected-result script takes the phonetic dictionary as input (DuckDB has no
encoder); the dictionary itself is checked against an independent encoder in
``test_phonetic``. Runs are compared under both policies and under each
alternative reading of an unclear rule.
"""

from __future__ import annotations

import functools

import pytest

from memberlink.plans import jobs
from memberlink.policy import AS_WRITTEN, GUARDED
from tests.conftest import table_folders
from tests.duck import assert_same_rows, run_expected_script

# Run frame -> table of the expected-result script.
FRAMES = {
    "history": "v_history", "plain_variants": "v_variants", "variants": "v_coded", "pairs": "v_pairs",
    "first_evidence": "v_pass1", "first_report": "v_report1", "expanded": "v_expanded",
    "second_evidence": "v_pass2", "second_report": "v_report2", "claim_counts": "v_claim_counts",
    "claim_facts": "v_claim_facts", "no_activity": "v_no_activity", "claims_evidence": "v_claims",
    "pcp": "v_pcp", "pcp_evidence": "v_pcp_match", "delete": "v_delete", "medicare": "v_medicare_members",
    "medicare_evidence": "v_medicare", "primary_coverage": "v_primary_spans",
    "coverage_evidence": "v_coverage", "unresolved": "v_unresolved", "rx": "v_rx",
    "rx_evidence": "v_rx_match", "merge": "v_merge", "ignore": "v_ignore", "rx_report": "v_rx_report",
    "outcomes": "v_outcomes", "evidence_all": "v_evidence_all",
}

CONFIGS = {
    "as_written": (AS_WRITTEN, {}),
    "guarded": (GUARDED, {"guarded": True}),
    "pcp_by_pcp": (AS_WRITTEN.with_options(pcp_left="pcp"), {"pcp_left_pcp": True}),
    "retired_both": (AS_WRITTEN.with_options(retired_sides="both"), {"retired_both": True}),
    "medicare_cross": (AS_WRITTEN.with_options(medicare_cross_tenant_only=True), {"medicare_cross": True}),
    "rx_no_blank": (AS_WRITTEN.with_options(blank_prescriber_matches=False), {"rx_no_blank": True}),
}
# Frames each alternative reading can change; the two policies compare every frame.
AFFECTED = {
    "pcp_by_pcp": ["pcp_evidence", "delete", "unresolved", "merge", "outcomes"],
    "retired_both": ["delete", "medicare_evidence", "coverage_evidence", "unresolved", "ignore", "outcomes"],
    "medicare_cross": ["medicare_evidence", "coverage_evidence", "unresolved", "ignore", "outcomes"],
    "rx_no_blank": ["rx_evidence", "rx_report"],
}


@functools.cache
def _run_pair(spark, root: str, config: str):
    policy, switches = CONFIGS[config]
    run = jobs.run(spark, root, policy)
    codes = [tuple(r) for r in run.dictionary.collect()]
    return run, run_expected_script(root, codes, **switches)


# Both policies run on every folder; each alternative reading on the smallest scale only.
CASES = ([(root, config, frame) for root in table_folders() for config in ("as_written", "guarded")
          for frame in FRAMES]
         + [(table_folders()[0], config, frame) for config in AFFECTED for frame in AFFECTED[config]])


@pytest.mark.parametrize("root,config,frame", CASES)
def test_frame_matches_expected(spark, root, config, frame):
    run, con = _run_pair(spark, root, config)
    assert_same_rows(getattr(run, frame), con, FRAMES[frame])


@pytest.mark.parametrize("root", table_folders())
@pytest.mark.parametrize("config", ["as_written", "guarded"])
def test_derived_summaries_match_expected(spark, root, config):
    run, con = _run_pair(spark, root, config)
    assert_same_rows(run.merge_group_labels(), con, "v_merge_groups")
    assert_same_rows(run.reason_counts(), con, "v_merge_reason_counts")
    assert_same_rows(run.decision_summary(), con, "v_decision_summary")
    assert_same_rows(run.conflicting_decisions(), con, "v_conflicts")
    assert_same_rows(run.merge_group_masters(), con, "v_group_masters")


@pytest.mark.parametrize("root", table_folders())
@pytest.mark.parametrize("config", ["as_written", "guarded"])
def test_audits_match_expected(spark, root, config):
    run, con = _run_pair(spark, root, config)
    guarded = config == "guarded"
    assert_same_rows(run.audit_phone(guarded), con, "v_audit_phone")
    assert_same_rows(run.audit_ssn(guarded), con, "v_audit_ssn")
    if guarded:
        assert_same_rows(run.missed_duplicates(), con, "v_missed")


@pytest.mark.parametrize("root", table_folders())
def test_every_pair_has_an_outcome(spark, root):
    written, _ = _run_pair(spark, root, "as_written")
    guarded, _ = _run_pair(spark, root, "guarded")
    pairs = {tuple(r) for r in written.pairs.select("link_id", "match_id").collect()}
    for run in (written, guarded):
        decided = {tuple(r) for r in run.outcomes.select("link_id", "match_id").collect()}
        assert decided == pairs
    # Under the guarded policy every pair has exactly one outcome.
    assert guarded.outcomes.count() == len(pairs)


@pytest.mark.parametrize("root", table_folders())
def test_passes_are_disjoint(spark, root):
    for config in ("as_written", "guarded"):
        run, _ = _run_pair(spark, root, config)
        first = run.first_evidence.select("link_id", "match_id")
        second = run.second_evidence.select("link_id", "match_id")
        assert first.intersect(second).count() == 0
