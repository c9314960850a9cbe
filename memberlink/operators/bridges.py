"""Links that alone hold a group of members together.

A link is such a bridge if no ring of links runs through it. Every group gets a spanning tree, grown step by step from its
smallest member. Each link outside the tree closes a ring and gets a random 128-bit mark, which both of its members take. The marks of
all members below a tree link, combined by exclusive or, cancel out unless a ring leads over that link; so
it is a bridge where they come to zero. Sums over subtrees take as many steps as the tree's depth has binary digits, and
no group is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlink.operators.groups import connected_groups
from memberlink.schemas import MEMBER, PAIR, PAIR_MEMBER_KEYS


def _spanning_trees(links: DataFrame, roots: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node, parent`` for every member, the parent of a root being null."""
    ways = materialize(links.select(F.col("low").alias("node"), F.col("high").alias("next")).unionByName(
        links.select(F.col("high").alias("node"), F.col("low").alias("next"))))
    none = F.lit(None).cast(roots.schema["node"].dataType)
    rings = [materialize(roots.select("node", none.alias("parent")))]
    while not rings[-1].isEmpty():
        reached = rings[-1].select("node").join(ways, "node").groupBy(F.col("next").alias("node")).agg(F.min("node").alias("parent"))
        # What is linked to the last ring lies in it, in the one before, or in the next.
        for ring in rings[-2:]:
            reached = reached.join(ring.select("node"), "node", "left_anti")
        rings.append(materialize(reached))
    return materialize(reduce(DataFrame.unionByName, rings))


def weak_links(merge: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``merge`` whose link is a bridge, with the number of members that would stay on either side without it."""
    one, two = (F.struct(*(F.col(f"p{k}_{key}").alias(key) for key in MEMBER)) for k in (1, 2))
    rows = merge.select(*PAIR, *PAIR_MEMBER_KEYS, F.least(one, two).alias("low"), F.greatest(one, two).alias("high")).filter("low <> high").distinct()
    rows = materialize(rows)
    links = rows.select("low", "high").distinct()
    groups = connected_groups(rows, materialize=materialize).select(
        F.struct(*MEMBER).alias("node"), F.struct(*(F.col(f"group_{key}").alias(key) for key in MEMBER)).alias("root"), "group_size")
    groups = materialize(groups)
    tree = _spanning_trees(links, groups.filter("node = root"), materialize)
    in_tree = tree.select(F.least("node", "parent").alias("low"), F.greatest("node", "parent").alias("high")).filter("low <> high")
    closing = links.join(in_tree, ["low", "high"], "left_anti").select(
        F.explode(F.array("low", "high")).alias("node"), *(F.xxhash64(F.lit(seed), "low", "high").alias(f"mark{seed}") for seed in (1, 2)))
    marks = closing.groupBy("node").agg(*(F.bit_xor(f"mark{seed}").alias(f"mark{seed}") for seed in (1, 2)))
    below = materialize(tree.join(marks, "node", "left").select(
        "node", F.col("parent").alias("up"), F.lit(1).cast("long").alias("part"), *(F.coalesce(f"mark{seed}", F.lit(0)).alias(f"mark{seed}") for seed in (1, 2))))
    while not below.filter("up is not null").isEmpty():
        # Members know what is less than 2^k steps below them, and who is 2^k steps above.
        added = below.filter("up is not null").groupBy(F.col("up").alias("node")).agg(
            F.sum("part").alias("more"), *(F.bit_xor(f"mark{seed}").alias(f"more{seed}") for seed in (1, 2)))
        further = below.select(F.col("node").alias("up"), F.col("up").alias("further"))
        below = materialize(below.join(added, "node", "left").join(further, "up", "left").select(
            "node", F.col("further").alias("up"), (F.col("part") + F.coalesce("more", F.lit(0))).alias("part"),
            *(F.col(f"mark{seed}").bitwiseXOR(F.coalesce(f"more{seed}", F.lit(0))).alias(f"mark{seed}") for seed in (1, 2))))
    bridges = (below.filter("mark1 = 0 and mark2 = 0").join(tree.filter("parent is not null"), "node").join(groups, "node")
               .select(F.least("node", "parent").alias("low"), F.greatest("node", "parent").alias("high"), "node", "part", "group_size"))
    side = {k: F.when(member == F.col("node"), F.col("part")).otherwise(F.col("group_size") - F.col("part")) for k, member in ((1, one), (2, two))}
    return rows.join(bridges, ["low", "high"]).select(*PAIR, "p1_tenant_id", "p1_member_sk", "p2_tenant_id", "p2_member_sk",
                                                      side[1].alias("p1_part"), side[2].alias("p2_part"))
