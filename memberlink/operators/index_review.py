"""Checks of the whole person index against the exact rules, whatever the queue holds.

The rules compare all members here, so values that tie nobody are left out: missing and blank ones, and SSNs and phones
without a digit other than 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlink.operators.groups import connected_groups
from memberlink.operators.persons import known_ssns
from memberlink.operators.rules import EXACT_RULES, KEY_SLOTS, match_sides, rule_rows
from memberlink.policy import GUARDED
from memberlink.schemas import MEMBER, PAIR


def index_rule_rows(variants: DataFrame) -> DataFrame:
    """Rows of the six exact rules for every member; two members are tied where they have one in common."""
    rows = rule_rows(variants, EXACT_RULES, GUARDED, blank_guard=True)
    return rows.filter(~F.col("reason").isin("ssn", "phone") | F.col("attr").rlike("[1-9]"))


def rebuild_index(history: DataFrame, rows: DataFrame, master_ids: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The person of every member of ``history`` by chains of rule matches, with the number of its members and master ids.

    Members that share a rule row are each linked to the first of them, so a common value makes one link per member.
    """
    member = F.struct(*MEMBER).alias("member")
    keyed = materialize(rows.select(member, F.struct("reason", *KEY_SLOTS, "attr").alias("key")))
    first = keyed.groupBy("key").agg(F.min("member").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    links = keyed.join(first, "key").filter("member <> first").select(
        *(F.col(f"{side}.{key}").alias(f"p{k}_{key}") for key in MEMBER for k, side in ((1, "first"), (2, "member")))).distinct()
    groups = connected_groups(links, materialize=materialize).select(
        member, F.struct(*(F.col(f"group_{key}").alias(key) for key in MEMBER)).alias("person"), "group_size")
    persons = materialize(history.select(member).distinct().join(groups, "member", "left").select(
        "member", F.coalesce("person", "member").alias("person"), F.coalesce("group_size", F.lit(1)).alias("members")))
    held = persons.join(master_ids, "member").groupBy("person").agg(F.count_distinct("master_id").alias("master_ids"))
    return persons.join(held, "person", "left").select("member.*", *(F.col(f"person.{key}").alias(f"person_{key}") for key in MEMBER), "members",
                                                       F.coalesce("master_ids", F.lit(0)).alias("master_ids"))


def doubtful_master_ids(variants: DataFrame, rows: DataFrame, master_ids: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Members that share master ids although no exact rule ties them, and whether their SSNs disagree."""
    sides = [master_ids.withColumnRenamed("member", side) for side in ("x", "y")]
    sharing = sides[0].join(sides[1], "master_id").filter("x < y").groupBy("x", "y").agg(F.array_sort(F.collect_set("master_id")).alias("master_ids"))
    keys = [F.col(f"{side}.{key}").alias(f"p{k}_{key}") for k, side in ((1, "x"), (2, "y")) for key in MEMBER]
    pairs = materialize(sharing.select(F.monotonically_increasing_id().alias("link_id"), F.lit(0).alias("match_id"), *keys, "master_ids"))
    pairs = pairs.join(match_sides(pairs, rows, rows).select(*PAIR).distinct(), PAIR, "left_anti")
    for k, side in ((1, "x"), (2, "y")):
        ssns = known_ssns(variants).toDF(f"p{k}_tenant_id", f"p{k}_member_sk", f"ssns_{side}")
        pairs = pairs.join(ssns, [f"p{k}_tenant_id", f"p{k}_member_sk"], "left")
    conflict = F.coalesce(~F.arrays_overlap("ssns_x", "ssns_y"), F.lit(False))
    return pairs.select(*(F.col(f"p{k}_{key}").alias(f"{key}_{side}") for k, side in ((1, "x"), (2, "y")) for key in MEMBER), "master_ids",
                        conflict.alias("ssn_conflict"))
