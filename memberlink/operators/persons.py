"""Persons: members joined by merge decisions or by a shared master id.

Blank values, those of white space only, count as missing. Members that share a
master id are each linked to the first of them, so an id held by very many
members makes one link per member.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlink.operators.groups import group_labels
from memberlink.schemas import MEMBER, PAIR, PAIR_MEMBER_KEYS

DEMOGRAPHICS = ["last_name", "first_name", "dob", "gender", "ssn"]


def _is_known(column: str) -> Column:
    return F.col(column).cast("string").rlike(r"(?U)\S")


def member_master_ids(variants: DataFrame) -> DataFrame:
    """Distinct ``member, master_id`` of all variants that carry a master id."""
    return variants.filter(_is_known("master_id")).select(F.struct(*MEMBER).alias("member"), "master_id").distinct()


def persons_of_linked(merge_keys: DataFrame, master_ids: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``member, person`` for every member linked to another; a person is named by its smallest member."""
    first = master_ids.groupBy("master_id").agg(F.min("member").alias("first"))
    shared = master_ids.join(first, "master_id").filter("member <> first").select(
        *(F.col(f"{side}.{key}").alias(f"p{k}_{key}") for key in MEMBER for k, side in ((1, "first"), (2, "member"))))
    return group_labels(merge_keys.select(*PAIR_MEMBER_KEYS).unionByName(shared), materialize=materialize).toDF("member", "person")


def persons_of_members(history: DataFrame, linked: DataFrame) -> DataFrame:
    """``member, person`` for every member of ``history``; those that are not ``linked`` are persons alone."""
    members = history.select(F.struct(*MEMBER).alias("member")).distinct()
    return members.join(linked, "member", "left").select("member", F.coalesce("person", "member").alias("person"))


def current_records(archive: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per person: its number of members, and the latest known value of each demographic field."""
    latest = [F.max(F.when(_is_known(field), F.struct("archived_at", F.col(field).alias("value")))).alias(field)
              for field in DEMOGRAPHICS]
    known = archive.withColumn("member", F.struct(*MEMBER)).join(persons, "member").groupBy("person").agg(*latest)
    sizes = persons.groupBy("person").agg(F.count(F.lit(1)).alias("members"))
    return sizes.join(known, "person", "left").select("person.*", "members", *(F.col(f"{f}.value").alias(f) for f in DEMOGRAPHICS))


def surviving_master_ids(master_ids: DataFrame, persons: DataFrame) -> DataFrame:
    """Every master id with the smallest one of its person, which survives."""
    held = master_ids.join(persons, "member").select("master_id", "person").distinct()
    survivors = held.groupBy("person").agg(F.min("master_id").alias("surviving_master_id"))
    return held.join(survivors, "person").select("master_id", "surviving_master_id", "person.*")


def known_ssns(variants: DataFrame) -> DataFrame:
    """Each member's distinct SSNs by digits, in order; all zeros is no SSN, and members without any are left out."""
    return (variants.select(*MEMBER, F.regexp_replace("ssn", "[^0-9]", "").alias("ssn")).filter(F.col("ssn").rlike("[1-9]"))
            .groupBy(*MEMBER).agg(F.array_sort(F.collect_set("ssn")).alias("ssns")))


def ssn_conflicts(merge: DataFrame, variants: DataFrame) -> DataFrame:
    """Merge pairs whose members both have SSNs but none in common, compared by digits; all zeros is no SSN."""
    known = known_ssns(variants)
    pairs = merge.select(*PAIR, *PAIR_MEMBER_KEYS).distinct()
    for k in (1, 2):
        pairs = pairs.join(known.toDF(f"p{k}_tenant_id", f"p{k}_member_sk", f"p{k}_ssns"), [f"p{k}_tenant_id", f"p{k}_member_sk"])
    return pairs.filter(~F.arrays_overlap("p1_ssns", "p2_ssns")).select(
        *PAIR, "p1_tenant_id", "p1_member_sk", "p2_tenant_id", "p2_member_sk", "p1_ssns", "p2_ssns")
