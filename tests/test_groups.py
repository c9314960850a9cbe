"""Merge groups equal the connected components found by a plain union-find."""

from __future__ import annotations

import random

from memberlink.operators.groups import connected_groups
from memberlink.session import cut_lineage


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {m for edge in edges for m in edge}
    groups = {}
    for m in members:
        groups.setdefault(find(m), []).append(m)
    return {m: (min(g), len(g)) for g in groups.values() for m in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    members = [(t, k) for t in ("2", "3", "10") for k in range(40)]
    edges = [tuple(rng.sample(members, 2)) for _ in range(70)]
    # A long chain needs many label rounds; repeated and mirrored links must not matter.
    chain = [("3", k) for k in range(100, 160)]
    edges += list(zip(chain, chain[1:]))
    edges += [(b, a) for a, b in edges[:10]] + edges[:5]
    edges.append((("2", 500), ("2", 500)))
    links = spark.createDataFrame([(a[0], a[1], b[0], b[1]) for a, b in edges],
                                  "p1_tenant_id string, p1_member_sk bigint, p2_tenant_id string, p2_member_sk bigint")
    got = {(r["tenant_id"], r["member_sk"]): ((r["group_tenant_id"], r["group_member_sk"]), r["group_size"])
           for r in connected_groups(links).collect()}
    assert got == _union_find(edges)


def test_no_links_no_groups(spark):
    links = spark.createDataFrame([], "p1_tenant_id string, p1_member_sk bigint, p2_tenant_id string, p2_member_sk bigint")
    assert connected_groups(links).count() == 0


def test_links_are_evaluated_once(spark):
    links = spark.createDataFrame([("2", 1, "2", 2)], "p1_tenant_id string, p1_member_sk bigint, p2_tenant_id string, p2_member_sk bigint")
    plans = []

    def write(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut_lineage(df)

    assert connected_groups(links, materialize=write).count() == 2
    assert sum("p1_member_sk" in plan for plan in plans) == 1


def test_groups_around_their_smallest_member_need_no_rounds(spark):
    links = spark.createDataFrame([("2", 1, "2", k) for k in range(2, 9)] + [("3", 5, "2", 9)],
                                  "p1_tenant_id string, p1_member_sk bigint, p2_tenant_id string, p2_member_sk bigint")
    sizes = []

    def write(df):
        written = cut_lineage(df)
        sizes.append(written.count())
        return written

    assert sorted(row.group_size for row in connected_groups(links, materialize=write).collect()) == [2, 2] + [8] * 8
    # The links, each member's label, and at the end all labels again; rounds in between have nothing to do.
    assert sizes[:2] == [8, 10] and sizes[-1] == 10 and not any(sizes[2:-1])
