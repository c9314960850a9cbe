"""Bridges between members and coverage of persons, against plain Python on small made-up rows."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from memberlink.operators import bridges, coverage, identities, reports
from memberlink.session import cut_lineage

MERGE = "link_id long, match_id long, p1_tenant_id string, p1_member_sk long, p2_tenant_id string, p2_member_sk long"


def _reached(start, links) -> set:
    near, found, waiting = collections.defaultdict(set), {start}, [start]
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    while waiting:
        new = near[waiting.pop()] - found
        found |= new
        waiting += new
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_weak_links_split_their_group(spark, seed):
    chosen = random.Random(seed)
    members = [(str(k % 3), k) for k in range(60)]
    ends = [chosen.sample(members[at:at + 9], 2) for at in range(0, 54, 6) for _ in range(7)]
    ends += [(a, b) for a, b in zip(members[:30:2], members[2:32:2], strict=True)] + [(members[0], members[0])]
    ends += [(b, a) for a, b in ends[:5]]
    rows = [(k, 1000 + k, *a, *b) for k, (a, b) in enumerate(ends)]
    got = bridges.weak_links(spark.createDataFrame(rows + rows[:3], MERGE), cut_lineage)
    want = collections.Counter()
    for row, (a, b) in zip(rows, ends, strict=True):
        rest = [link for link in ends if set(link) != {a, b}]
        if a != b and b not in _reached(a, rest):
            want[*row, len(_reached(a, rest)), len(_reached(b, rest))] += 1
    assert collections.Counter(map(tuple, got.collect())) == want and want


def test_no_merges_have_no_weak_links(spark):
    assert bridges.weak_links(spark.createDataFrame([], MERGE), cut_lineage).count() == 0


@pytest.fixture(scope="module")
def covered(spark):
    chosen, day = random.Random(3), dt.date(2024, 1, 1)
    person = {("1", 1): ("1", 1), ("2", 1): ("1", 1), ("3", 5): ("1", 1), ("1", 2): ("1", 2)}
    members = [*person, ("9", 9)]
    spans = [(*chosen.choice(members), day + dt.timedelta(a := chosen.randint(0, 900)), day + dt.timedelta(a + chosen.randint(-3, 60)),
              chosen.choice("NNNNNyY"), "clash") for _ in range(60)]
    spans += spans[:4] + [("1", 2, dt.date(2025, 6, 1), dt.date(9999, 12, 31), "N", ""), ("1", 2, day, None, "N", ""), ("1", 2, day, day, None, "")]
    claims = [(k, *chosen.choice(members), day + dt.timedelta(chosen.randint(-10, 1000))) for k in range(300)]
    tables = [spark.createDataFrame(claims + claims[:9], "claim_sk long, tenant_id string, member_sk long, service_date date"),
              spark.createDataFrame(spans, "tenant_id string, member_sk long, eff_date date, term_date date, deleted_ind string, person string"),
              spark.createDataFrame([(a, b) for a, b in person.items()], "member struct<tenant_id:string,member_sk:long>, person struct<tenant_id:string,member_sk:long>")]
    good = [((s[0], s[1]), s[2], s[3]) for s in spans if s[4] == "N" and s[3] and s[2] <= s[3]]
    return tables, claims, good, person


def test_claims_are_checked_on_their_service_date(covered):
    (claim, spans, persons), claims, good, person = covered
    want = collections.Counter()
    for number, tenant, member, date in claims:
        own, by = (tenant, member), {who for who, start, end in good if start <= date <= end}
        others = sorted(who for who in by if person.get(who, who) == person.get(own, own) and who != own)
        found = ("own", own) if own in by else ("other", others[0]) if others else ("none", (None, None))
        want[number, *own, date, found[0], *found[1]] += 1
    got = coverage.coverage_at_service(claim, spans, persons)
    assert collections.Counter(map(tuple, got.collect())) == want
    assert {row.covered_by for row in got.collect()} == {"own", "other", "none"}


def test_periods_and_gaps_are_those_of_covered_days(covered):
    (_, spans, persons), _, good, person = covered
    days = collections.defaultdict(lambda: collections.defaultdict(set))
    last = dt.date(2027, 12, 31)  # stands for the open end
    for who, start, end in good:
        for k in range((min(end, last) - start).days + 1):
            days[person.get(who, who)][start + dt.timedelta(k)].add(who)
    want = set()
    for who, held in days.items():
        end = None
        for date in sorted(held):
            if end is None or (date - end).days > 1:
                start, gap, members = date, (date - end).days - 1 if end else None, set()
            members |= held[date]
            end = date
            if date + dt.timedelta(1) not in held:
                want.add((*who, start, dt.date(9999, 12, 31) if end == last else end, len(members), gap))
    got = [tuple(row) for row in coverage.person_coverage(spans, persons).collect()]
    assert len(got) == len(want) and set(got) == want


def test_summary_takes_the_greatest_text_and_null_over_all(spark):
    rows = [(1, 1, "ssn", "9"), (1, 1, "ssn", "10"), (1, 1, "zip", None), (1, 1, "zip", "7"), (1, 2, "zip", ""), (1, 2, "zip", "")]
    evidence = spark.createDataFrame(rows, "link_id long, match_id long, reason string, attr string")
    assert {tuple(row) for row in reports.summarise_evidence(evidence).collect()} == {(1, 1, "ssn", "9"), (1, 1, "zip", None), (1, 2, "zip", "")}
    assert reports.summarise_evidence(evidence.filter(F.lit(False))).count() == 0


def test_claims_have_the_identity_of_their_service_date(spark):
    # Made-up members: one changes name twice in a day, one has two versions at one time, one is unknown.
    versions = [("1", 1, "2024-03-01 09:00", "Ash", "A"), ("1", 1, "2025-06-01 08:00", "Elm", "A"), ("1", 1, "2025-06-01 17:00", "Oak", "A"),
                ("1", 1, "2025-06-01 17:00", "Oak", "A"), ("2", 1, "2020-01-01 00:00", None, "B"), ("2", 1, "2020-01-01 00:00", "Fir", None)]
    archive = spark.createDataFrame(versions, "tenant_id string, member_sk long, archived_at string, last_name string, ssn string").select(
        "*", F.lit("x").alias("identity"), F.lit(None).cast("string").alias("first_name"), F.lit(None).cast("date").alias("dob"),
        F.lit("F").alias("gender")).withColumn("archived_at", F.to_timestamp("archived_at"))
    days = [(1, "1", 1, "2024-02-29"), (2, "1", 1, "2024-03-01"), (3, "1", 1, "2025-05-31"), (4, "1", 1, "2025-06-01"), (4, "1", 1, "2025-06-01"),
            (5, "1", 1, "2027-01-01"), (6, "2", 1, "2026-01-01"), (7, "9", 9, "2026-01-01")]
    claim = spark.createDataFrame(days, "claim_sk long, tenant_id string, member_sk long, day string").select(
        "*", F.to_date("day").alias("service_date"), F.lit(1).alias("until"))
    got = identities.identity_at_service(claim, archive)
    assert sorted((row.claim_sk, row.last_name, row.ssn, row.outdated) for row in got.collect()) == [
        (1, None, None, None), (2, "Ash", "A", True), (3, "Ash", "A", True), (4, "Oak", "A", False), (5, "Oak", "A", False),
        (6, "Fir", None, False), (7, None, None, None)]
    assert identities.identity_at_service(claim.limit(0), archive).count() == 0
    assert identities.identity_at_service(claim, archive.limit(0)).filter("known_since is null").count() == 7
