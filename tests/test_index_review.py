"""All databases as one, and checks of the whole person index, against plain Python and against tables stacked beforehand."""

from __future__ import annotations

import collections
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from memberlink.operators import near_misses, scoring
from memberlink.plans import jobs
from memberlink.plans.adjudicate import Adjudication
from memberlink.policy import GUARDED
from memberlink.schemas import TABLE_SCHEMAS
from memberlink.sources.tables import ARRIVED_AT, AllTables, Tables
from tests.conftest import table_folders
from tests.duck import connect


def _rows(df) -> collections.Counter:
    return collections.Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module", params=table_folders(), ids=os.path.basename)
def root(request):
    return request.param


@pytest.fixture(scope="module")
def stacked(root, tmp_path_factory):
    """A folder of the same tables, each stacked with its onboarded part by DuckDB."""
    folder, con = tmp_path_factory.mktemp("stacked"), connect(root)
    for table, schema in TABLE_SCHEMAS.items():
        columns = ", ".join(schema.fieldNames())
        if os.path.exists(os.path.join(root, f"onboard_{table}.parquet")):
            more = f"SELECT {columns} FROM onboard_{table}"
        else:
            own = ", ".join(f.name if f.name in ("source_id", "tenant_id", "member_sk") else f"e.{f.name}" for f in schema)
            more = f"SELECT {own} FROM (SELECT source_id, tenant_id, member_sk, unnest({table}) e FROM onboard_member)"
        con.execute(f"COPY (SELECT {columns} FROM {table} UNION ALL {more}) TO '{folder}/{table}.parquet'")
    return str(folder)


def test_tables_are_stacked_with_their_onboarded_part(spark, root, stacked):
    for table in TABLE_SCHEMAS:
        assert _rows(getattr(AllTables(spark, root), table)) == _rows(getattr(Tables(spark, stacked), table)), table


def test_run_over_all_databases(spark, root, stacked):
    got = [tuple(row) for row in jobs.run_all_databases(spark, root).collect()]
    plain = jobs.run(spark, stacked)
    members = {(row.link_id, row.match_id): (row.p1_tenant_id, row.p1_member_sk, row.p2_tenant_id, row.p2_member_sk) for row in plain.pairs.collect()}
    want = {(row.outcome, *members[row.link_id, row.match_id]) for row in plain.outcomes.collect()}
    want |= {("prescriber", *members[row.link_id, row.match_id]) for row in plain.rx_evidence.collect()}
    for name, hits in (("audit_phone", plain.audit_phone()), ("audit_ssn", plain.audit_ssn())):
        want |= {(name, row.tenant_id_x, row.member_sk_x, row.tenant_id_y, row.member_sk_y) for row in hits.collect()}
    assert len(got) == len(set(got)) and set(got) == want


def _digits(value: str | None) -> str | None:
    found = re.sub("[^0-9]", "", value or "")
    return found if found.strip("0") else None


def _tie_keys(row) -> set[tuple]:
    """What ties two members by an exact rule, when both have it."""
    name, born = (row.last_code, row.first_code), row.dob
    ssn, phone, hicn, email = (value if value and value.strip() else None for value in (row.ssn, row.phone, row.hicn, row.email))
    found = {("ssn", ssn if _digits(ssn) else None), ("phone", *name, born, phone if _digits(phone) else None), ("email", *name, born, email),
             ("subscriber", *name, born, row.tenant_id, row.subscriber_sk), ("hicn", *name, hicn), ("zip", *name, born, row.gender, row.zip)}
    return {key for key in found if None not in key}


def test_index_is_rebuilt_and_doubted_as_by_plain_python(spark, root, stacked):
    run = jobs.run(spark, stacked)
    ties, masters, ssns = (collections.defaultdict(set) for _ in range(3))
    for row in run.variants.collect():
        member = (row.tenant_id, row.member_sk)
        ties[member] |= _tie_keys(row)
        if row.master_id and row.master_id.strip():
            masters[member].add(row.master_id)
        if _digits(row.ssn):
            ssns[member].add(_digits(row.ssn))
    members = {tuple(row) for row in run.history.select("tenant_id", "member_sk").collect()}
    person = {member: member for member in members}
    holders = collections.defaultdict(list)
    for member, keys in ties.items():
        for key in keys:
            holders[key].append(member)
    moved = True
    while moved:
        moved = False
        for held in holders.values():
            low = min(person[member] for member in held)
            for member in held:
                moved |= person[member] != low
                person[member] = low
    sizes, ids = collections.Counter(person.values()), collections.defaultdict(set)
    for member, low in person.items():
        ids[low] |= masters[member]
    assert _rows(jobs.rebuild_index(spark, root)) == collections.Counter(
        (*member, *low, sizes[low], len(ids[low])) for member, low in person.items())

    sharing = collections.defaultdict(list)
    for member, found in masters.items():
        for master in found:
            sharing[master].append(member)
    pairs = {(x, y) for held in sharing.values() for x in held for y in held if x < y and not ties[x] & ties[y]}
    want = {(*x, *y, tuple(sorted(masters[x] & masters[y])), bool(ssns[x] and ssns[y] and not ssns[x] & ssns[y])) for x, y in pairs}
    got = [(*row[:4], tuple(row[4]), row[5]) for row in jobs.doubtful_master_ids(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want


def test_near_misses_equal_all_pairs(spark):
    # Made up for the test.
    numbers = ["123-45-6789", "123456788", "123 45 6780", "223456789", "000000000", "000000001", "12345678", None, "--", "123456789"]
    rows = [(str(k % 2), k, "SM", "JN" if k % 5 else None, dt.date(2000, 1, 1 + k % 2), ssn, phone) for k, (ssn, phone) in enumerate(
        zip(numbers * 3, numbers[3:] * 4, strict=False))] + [("0", 2, "SM", "JN", dt.date(2000, 1, 1), "999999999", "(1) 2")]
    variants = spark.createDataFrame(rows, "tenant_id string, member_sk long, last_code string, first_code string, dob date, ssn string, phone string")
    want, held = set(), collections.defaultdict(set)
    for tenant, member, *_, ssn, phone in rows:
        held["ssn", tenant, member].add(_digits(ssn))
        held["phone", tenant, member].add(_digits(phone))
    for a in rows:
        for b in rows:
            for k, kind in ((5, "ssn"), (6, "phone")):
                one, two = _digits(a[k]), _digits(b[k])
                if a[:2] < b[:2] and a[2:5] == b[2:5] and None not in a[2:5] and one and two and len(one) == len(two):
                    if sum(x != y for x, y in zip(one, two, strict=True)) == 1 and not (held[kind, *a[:2]] & held[kind, *b[:2]]) - {None}:
                        want.add((kind, *a[:2], *b[:2], one, two))
    got = [tuple(row) for row in near_misses.near_miss_identifiers(variants).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 10
    assert near_misses.near_miss_identifiers(variants.limit(0)).count() == 0


def test_pair_scores_equal_plain_expectation_maximisation(spark, root):
    pairs = jobs.run(spark, root).pairs.collect()

    def compared(row, field):
        one, two = row[f"p1_{field}"], row[f"p2_{field}"]
        return None if one is None or two is None or not str(one).strip() or not str(two).strip() else one == two

    seen = [[compared(row, field) for field in scoring.FIELDS] for row in pairs]
    share, m, u = 0.5, [0.9] * 8, [0.1] * 8
    for _ in range(2000):
        match = []
        for row in seen:
            p, q = share, 1 - share
            for agrees, in_match, in_other in zip(row, m, u, strict=True):
                if agrees is not None:
                    p *= in_match if agrees else 1 - in_match
                    q *= in_other if agrees else 1 - in_other
            match.append(p / (p + q))
        share = sum(match) / len(match)
        for k in range(8):
            known = [(p, row[k]) for p, row in zip(match, seen, strict=True) if row[k] is not None]
            m[k] = sum(p for p, agrees in known if agrees) / sum(p for p, _ in known)
            u[k] = sum(1 - p for p, agrees in known if agrees) / sum(1 - p for p, _ in known)
    got = {(row.link_id, row.match_id): row.match_probability for row in jobs.score_pairs(spark, root).collect()}
    assert len(got) == len(pairs)
    assert all(abs(got[row.link_id, row.match_id] - p) <= 0.01 for row, p in zip(pairs, match, strict=True))


def test_fields_without_evidence_keep_their_values():
    assert scoring.fit_matches(["--------"], [5]).tolist() == [0.5]


def test_changes_between_runs(spark, root, tmp_path):
    outcomes = []
    for as_of in (dt.datetime(2026, 7, 1, 12), dt.datetime(2026, 10, 1, 12)):
        folder, con = tmp_path / str(as_of.month), connect(root)
        folder.mkdir()
        for table in TABLE_SCHEMAS:
            known = f"WHERE {ARRIVED_AT[table]} <= TIMESTAMP '{as_of}'" if table in ARRIVED_AT else ""
            con.execute(f"COPY (SELECT * FROM {table} {known}) TO '{folder}/{table}.parquet'")
        run = Adjudication(Tables(spark, str(folder)), as_of, GUARDED)
        outcomes.append({(row.link_id, row.match_id): row.outcome for row in run.outcomes.collect()})
    before, after = outcomes
    want = {(*pair, before.get(pair), outcome) for pair, outcome in after.items() if before.get(pair) != outcome}
    assert _rows(jobs.rerun_changes(spark, root)) == collections.Counter(want)


def test_rule_jobs_read_queued_members_only(spark, root):
    run = jobs.run(spark, root)
    evidence = run.first_evidence.collect()
    for reason in ("ssn", "phone", "email", "subscriber", "hicn", "zip"):
        assert _rows(getattr(jobs, f"match_{reason}")(spark, root)) == collections.Counter(tuple(row) for row in evidence if row.reason == reason)
    whole = run.variants.withColumn("member", F.struct("tenant_id", "member_sk"))
    sides = [run.pairs.select("link_id", "match_id", F.lit(k).alias("side"), F.struct(
        F.col(f"p{k}_tenant_id").alias("tenant_id"), F.col(f"p{k}_member_sk").alias("member_sk")).alias("member")) for k in (1, 2)]
    got = jobs.pair_side_variants(spark, root)
    assert _rows(got) == _rows(sides[0].unionByName(sides[1]).join(whole, "member").select(*got.columns))
    confirmed = {(row.link_id, row.match_id) for row in evidence} | {(row.link_id, row.match_id) for row in run.second_evidence.collect()}
    assert _rows(jobs.remaining_pairs(spark, root)) == collections.Counter(
        tuple(row) for row in run.pairs.collect() if (row.link_id, row.match_id) not in confirmed)


def test_numbers_are_compared_only_under_names_of_several_members(spark):
    # Made up for the test: one member with two phones, two members with equal numbers, and two whose phones differ in a digit.
    born, other = dt.date(2000, 1, 1), dt.date(2000, 1, 2)
    rows = [("2", 1, "SM", "JN", born, None, "5551230001"), ("2", 1, "SM", "JN", born, None, "5551230002"),
            ("2", 2, "SM", "JN", other, "123456789", None), ("3", 2, "SM", "JN", other, "123-45-6789", ""),
            ("2", 3, "PRN", "AN", born, None, "5551230003"), ("3", 3, "PRN", "AN", born, None, "5551230004"), ("3", 3, "PRN", "AN", born, None, "5551230004"),
            ("2", 4, None, "AN", born, None, "5551230005"), ("3", 5, None, "AN", born, None, "5551230006")]
    variants = spark.createDataFrame(rows, "tenant_id string, member_sk long, last_code string, first_code string, dob date, ssn string, phone string")
    compared = []
    found = near_misses.near_miss_identifiers(variants, lambda df: compared.append(df) or df)
    assert [tuple(row) for row in found.collect()] == [("phone", "2", 3, "3", 3, "5551230003", "5551230004")]
    assert sorted(row.value for row in compared[0].collect()) == ["5551230003", "5551230004"]
