"""Persons, surviving master ids and SSN conflicts against plain Python over the same lists."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from memberlink.plans import jobs
from tests.conftest import table_folders


def _key(member: tuple) -> tuple:
    return tuple((value is not None, value) for value in member)


@pytest.mark.parametrize("root", table_folders())
def test_persons_match_plain_python(spark, root):
    run = jobs.run(spark, root)
    merge = run.merge.select("link_id", "match_id", "p1_tenant_id", "p1_member_sk", "p2_tenant_id", "p2_member_sk").collect()
    variants = run.plain_variants.select("tenant_id", "member_sk", "master_id", "ssn").collect()
    person = {tuple(row): tuple(row) for row in run.history.select("tenant_id", "member_sk").distinct().collect()}
    links, holders, ssns = [(tuple(row[2:4]), tuple(row[4:6])) for row in merge], defaultdict(set), defaultdict(set)
    for tenant, member, master, ssn in variants:
        if (master or "").strip():
            holders[master].add((tenant, member))
        digits = re.sub("[^0-9]", "", ssn or "")
        if digits.strip("0"):
            ssns[tenant, member].add(digits)
    links += [(a, b) for members in holders.values() for a in [min(members, key=_key)] for b in members]
    moved = True
    while moved:
        moved = False
        for a, b in links:
            low = min(person[a], person[b], key=_key)
            moved |= person[a] != low or person[b] != low
            person[a] = person[b] = low

    known = defaultdict(dict)
    fields = ["last_name", "first_name", "dob", "gender", "ssn"]
    for row in run.t.member_archive.collect():
        best = known[person[row.tenant_id, row.member_sk]]
        for field in fields:
            if row[field] is not None and str(row[field]).strip():
                value = (row.archived_at is not None, row.archived_at, row[field])
                best[field] = max(best.get(field, value), value)
    sizes = defaultdict(int)
    for low in person.values():
        sizes[low] += 1
    want = {(*low, n, *(known[low].get(field, (None,))[-1] for field in fields)) for low, n in sizes.items()}
    got = run.unified_persons().collect()
    assert {tuple(row) for row in got} == want and len(got) == len(want)

    survivors = {}
    for master, members in holders.items():
        low = person[next(iter(members))]
        survivors[low] = min(survivors.get(low, master), master)
    want = sorted((master, survivors[low], *low) for master, members in holders.items() for low in [person[next(iter(members))]])
    assert sorted(map(tuple, run.master_id_crosswalk().collect())) == want

    want = {(*row, *(tuple(sorted(ssns[side])) for side in (tuple(row[2:4]), tuple(row[4:6])))) for row in merge
            if ssns[tuple(row[2:4])] and ssns[tuple(row[4:6])] and not ssns[tuple(row[2:4])] & ssns[tuple(row[4:6])]}
    got = run.merge_ssn_conflicts().collect()
    assert {(*row[:6], tuple(row.p1_ssns), tuple(row.p2_ssns)) for row in got} == want and len(got) == len(want)
