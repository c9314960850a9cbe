"""Plan shapes: no all-pairs joins, filters reach the scans, Python runs only in the encoder."""

from __future__ import annotations

import datetime as dt

import pytest

from memberlink.operators import phonetic, rules
from memberlink.plans import jobs
from memberlink.plans.adjudicate import Adjudication
from memberlink.policy import AS_WRITTEN, GUARDED
from memberlink.sources.tables import PartlyWrittenTables, Tables
from tests.conftest import data_dir

FRAMES = ["first_evidence", "second_evidence", "claims_all", "pcp_all", "medicare_all", "coverage_all",
          "rx_evidence", "merge", "ignore", "outcomes", "evidence_all"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module", params=[AS_WRITTEN, GUARDED], ids=["as_written", "guarded"])
def lazy_run(spark, request):
    # Each plan reaches back to the scans or to the last table the run wrote.
    return Adjudication(Tables(spark, data_dir("sf0.001")), policy=request.param)


@pytest.mark.parametrize("frame", FRAMES)
def test_no_all_pairs_joins(lazy_run, frame):
    plan = _plan(getattr(lazy_run, frame))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan, "no row-at-a-time Python"


@pytest.mark.parametrize("guarded", [False, True])
def test_audits_join_on_block_keys(lazy_run, guarded):
    for df in (lazy_run.audit_phone(guarded), lazy_run.audit_ssn(guarded)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_and_columns_reach_the_scans(spark, lazy_run):
    # Print whole filter lists in the plan instead of the default 100 characters.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(lazy_run.claim_counts)
    assert "GreaterThan(service_date" in plan
    assert "IsNotNull(encounter_id)" in plan
    # Only the needed columns are read from the claim lines.
    assert "ReadSchema: struct<source_id:string,claim_sk:bigint,encounter_id:bigint>" in plan
    coverage = _plan(lazy_run.primary_coverage)
    assert "EqualTo(deleted_ind,N)" in coverage and "LessThanOrEqual(eff_date" in coverage


def test_encoder_runs_once_per_distinct_name(lazy_run):
    assert _plan(phonetic.phonetic_dictionary(lazy_run.plain_variants)).count("ArrowEvalPython") == 1
    # Codes are joined back from the written dictionary; no variant row meets the encoder.
    assert "ArrowEvalPython" not in _plan(lazy_run.variants)


def test_both_sides_of_a_pair_are_brought_together_once(spark):
    pairs = spark.createDataFrame([], "link_id long, match_id long, p1_tenant_id string, p1_member_sk long, p2_tenant_id string, p2_member_sk long")
    variants = spark.createDataFrame([], "tenant_id string, member_sk long, last_code string, first_code string, dob date, gender string, "
                                         "subscriber_sk long, ssn string, email string, phone string, zip string, hicn string")
    plan = _plan(rules.first_pass_matches(pairs, variants, AS_WRITTEN))
    assert plan.count("hashpartitioning(link_id") == 1 and plan.count("Join") == 1


def test_master_ids_need_no_addresses_or_medicare_numbers(spark):
    plan = _plan(Adjudication(Tables(spark, data_dir("sf0.001")), materialize=lambda df: df).master_ids)
    assert "master_id" in plan and "phone" not in plan and "hicn" not in plan


def test_variants_of_queued_members_are_taken_from_those_of_all(spark):
    written = []
    run = Adjudication(Tables(spark, data_dir("sf0.001")), materialize=lambda df: written.append(df) or df)
    assert run.variants and run.queued_members
    before = len(written)
    assert run.queued_variants and len(written) == before + 1


class ReadTables(Tables):
    """Tables that note which of them are read."""

    def _stored(self, table):
        self.__dict__.setdefault("read", []).append(table)
        return super()._stored(table)


def test_both_coverage_rules_read_coverage_once(spark):
    tables = ReadTables(spark, data_dir("sf0.001"))
    run = Adjudication(tables, materialize=lambda df: df)
    assert run.medicare_all and run.coverage_all
    assert tables.read.count("coverage") == 1


def test_runs_at_two_times_read_claims_once(spark, monkeypatch):
    read, stored = [], Tables._stored
    monkeypatch.setattr(Tables, "_stored", lambda self, table: read.append(table) or stored(self, table))
    assert jobs.rerun_changes(spark, data_dir("sf0.001")).columns == ["link_id", "match_id", "outcome_before", "outcome_after"]
    assert read.count("claim") == read.count("claim_line") == 1


def test_written_claims_are_known_only_from_their_arrival(spark):
    # Made up for the test.
    claims = spark.sql("""select 'A_ODS' source_id, '2' tenant_id, 1L member_sk, claim_sk, 5L provider_sk, date'2026-06-01' service_date, loaded_at
                          from values (1L, timestamp'2026-06-02 00:00:00'), (2L, timestamp'2026-08-02 00:00:00'), (2L, timestamp'2026-08-02 00:00:00') t(claim_sk, loaded_at)""")
    lines = claims.select("source_id", "claim_sk")
    known = [PartlyWrittenTables(spark, "", {"claim": claims, "claim_line": lines}, known_at=dt.datetime(2026, month, 1, 12)) for month in (7, 10)]
    assert [sorted(row.claim_sk for row in tables.claim.collect()) for tables in known] == [[1], [1, 2, 2]]
    assert known[0].claim_line.count() == 3 and known[0].claim_line.filter("encounter_id is not null").count() == 0


def test_names_are_coded_before_addresses_repeat_them(spark):
    written = []
    run = Adjudication(Tables(spark, data_dir("sf0.001")), materialize=lambda df: written.append(df) or df)
    assert run.coded_variants
    history, dictionary, variants = written
    assert "phone" not in history.columns and "phone#" not in _plan(dictionary)
    assert {"phone", "last_code", "first_code"} <= set(variants.columns)


def test_second_pass_reads_variants_once_for_all_rules(spark):
    pairs = spark.createDataFrame([], "link_id long, match_id long, p1_tenant_id string, p1_member_sk long, p2_tenant_id string, p2_member_sk long")
    expanded = spark.createDataFrame([], "tenant_id string, member_sk long, last_code string, first_code string, dob date, gender string, subscriber_sk long, "
                                         "ssn string, email string, phone string, zip string, hicn string, inherited boolean")
    evidence = spark.createDataFrame([], "link_id long, match_id long, reason string, attr string")
    plan = _plan(rules.second_pass_matches(pairs, expanded, evidence, AS_WRITTEN))
    assert plan.count("Scan ExistingRDD[tenant_id") == 1


def test_persons_are_found_from_keys_and_open_pairs(spark):
    run = Adjudication(Tables(spark, data_dir("sf0.001")), keys_only=True)
    assert run.linked_persons.count() and run.pairs.columns == ["link_id", "match_id", "p1_tenant_id", "p2_tenant_id", "p1_member_sk", "p2_member_sk"]
    # Claims are only counted for members of pairs that no exact rule confirmed.
    sides = [run.open_pairs.select(f"p{k}_tenant_id", f"p{k}_member_sk") for k in (1, 2)]
    undecided = {tuple(row) for side in sides for row in side.collect()}
    counted = {(row.tenant_id, row.member_sk) for row in run.open_claim_facts.collect()}
    assert counted and counted <= undecided
    whole = Adjudication(Tables(spark, data_dir("sf0.001")))
    alone = {(row.member, row.person) for row in whole.persons.collect()} - {(row.member, row.person) for row in run.linked_persons.collect()}
    assert all(member == person for member, person in alone)
    assert sorted(whole.merge_member_keys().collect()) == sorted(run.merge_member_keys().collect())
