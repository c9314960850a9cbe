"""Audits of the whole population for duplicates that the queue missed.

Variants are projected and deduplicated, guarded *before* the self-join (a block
of n rows yields up to n² hits, so placeholder phones and SSNs are the risk),
self-joined on the blocking keys, filtered to different master ids and then
reduced by the queue. Blocks are never capped. A large one is dealt into parts:
each row of one side meets the whole other side in the task of its part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlink.operators.rules import is_blank
from memberlink.schemas import MEMBER

BLOCK_KEYS = ["last_code", "first_code", "dob", "gender"]
#: Rows of one side of a block that one task compares with the other side.
PART_ROWS = 500


def _member_less(tx: Column, mx: Column, ty: Column, my: Column) -> Column:
    """Member x sorts before member y: tenant id in byte order, then surrogate key."""
    return (tx < ty) | ((tx == ty) & (mx < my))


def with_parts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add the number of ``parts`` that each row's block is dealt into, 1 for nearly all."""
    large = (rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts")).filter("parts > 1")
             .withColumnsRenamed({key: f"{key}_large" for key in keys}))
    cond = [rows[key].eqNullSafe(large[f"{key}_large"]) for key in keys]
    return rows.join(large, cond, "left").select(*rows.columns, F.coalesce("parts", F.lit(1)).alias("parts"))


def alike_variants(variants: DataFrame) -> DataFrame:
    """Variants whose name codes, birth date and gender occur under more than one master id; no other can be a hit.

    A 64-bit code stands for these keys, null ones included. Two blocks with one code only mean that more rows are kept.
    """
    known = variants.select(*MEMBER, "master_id", *BLOCK_KEYS, "phone", "ssn", "zip", F.xxhash64(*BLOCK_KEYS).alias("block")).filter("master_id is not null")
    several = known.groupBy("block").agg(F.min("master_id").alias("least"), F.max("master_id").alias("most")).filter("least < most")
    return known.join(several, "block", "left_semi").drop("block")


def _audit(variants: DataFrame, pairs: DataFrame, value: str, carried: list[str],
           guarded: bool) -> DataFrame:
    rows = variants.select(*MEMBER, "master_id", *BLOCK_KEYS, value, *carried).distinct()
    rows = rows.filter(F.col(value).isNotNull() & F.col("master_id").isNotNull())
    for c in carried:
        rows = rows.filter(F.col(c).isNotNull())
    if guarded:
        for c in BLOCK_KEYS:
            rows = rows.filter(F.col(c).isNotNull())
        rows = rows.filter(~is_blank(F.col(value)))
    side = [*MEMBER, "master_id", *carried]
    rows = with_parts(rows, [*BLOCK_KEYS, value])
    part = F.pmod(F.xxhash64(*side), F.col("parts")).alias("part")
    x = rows.select(*BLOCK_KEYS, value, part, *[F.col(c).alias(f"{c}_x") for c in side])
    y = rows.select(*[F.col(c).alias(f"{c}__y") for c in BLOCK_KEYS + [value]],
                    *[F.col(c).alias(f"{c}_y") for c in side], F.explode(F.expr("sequence(0, parts - 1)")).alias("part_y"))
    cond = [x["part"] == y["part_y"]]
    cond += [x[c].eqNullSafe(y[f"{c}__y"]) for c in BLOCK_KEYS] + [x[value] == y[f"{value}__y"]]
    hits = x.join(y, cond, "inner").filter(F.col("master_id_x") != F.col("master_id_y"))
    if guarded:
        hits = hits.filter(_member_less(F.col("tenant_id_x"), F.col("member_sk_x"),
                                        F.col("tenant_id_y"), F.col("member_sk_y")))
    queued = pairs.select(F.col("p1_tenant_id").alias("tenant_id_x"), F.col("p1_member_sk").alias("member_sk_x"),
                          F.col("p2_tenant_id").alias("tenant_id_y"), F.col("p2_member_sk").alias("member_sk_y"))
    if guarded:
        mirrored = queued.select(F.col("tenant_id_y").alias("tenant_id_x"), F.col("member_sk_y").alias("member_sk_x"),
                                 F.col("tenant_id_x").alias("tenant_id_y"), F.col("member_sk_x").alias("member_sk_y"))
        queued = queued.unionByName(mirrored)
    keys = ["tenant_id_x", "member_sk_x", "tenant_id_y", "member_sk_y"]
    hits = hits.join(queued.distinct(), keys, "left_anti")
    out = [*BLOCK_KEYS, value] + [f"{c}_x" for c in side] + [f"{c}_y" for c in side]
    return hits.select(*out)


def audit_phone(variants: DataFrame, pairs: DataFrame, guarded: bool = False) -> DataFrame:
    """Members that share name codes, birth date, gender and phone but not master id.

    Both ZIPs must be present but need not be equal. Without ``guarded`` both
    orientations are reported and only the queued orientation is removed.
    """
    return _audit(variants, pairs, "phone", ["zip"], guarded)


def audit_ssn(variants: DataFrame, pairs: DataFrame, guarded: bool = False) -> DataFrame:
    """As :func:`audit_phone` with SSN in place of phone and no ZIP condition."""
    return _audit(variants, pairs, "ssn", [], guarded)


def missed_duplicate_pairs(phone_hits: DataFrame, ssn_hits: DataFrame) -> DataFrame:
    """Distinct member pairs found by either one-orientation audit, with audit flags."""
    keys = ["tenant_id_x", "member_sk_x", "tenant_id_y", "member_sk_y"]
    tagged = (phone_hits.select(*keys, F.lit("phone").alias("by"))
              .unionByName(ssn_hits.select(*keys, F.lit("ssn").alias("by"))))
    return (tagged.groupBy(*keys)
            .agg(F.max(F.col("by") == "phone").alias("by_phone"),
                 F.max(F.col("by") == "ssn").alias("by_ssn"),
                 F.count(F.lit(1)).alias("hits")))


def identifier_block_skew(variants: DataFrame, min_members: int = 100,
                          relative_error: float = 0.01) -> DataFrame:
    """Phone and SSN values held by at least ``min_members`` members, with estimated counts.

    A value's variant rows bound its member count from above, so an exact
    row count (partially aggregated before the shuffle) first discards every
    value with fewer rows. Only the surviving values get a HyperLogLog++
    estimate of distinct members; its sketches merge before the shuffle, so a
    placeholder held by a large share of all members never lands in one task.
    """
    values = (variants.select(*MEMBER, F.lit("phone").alias("kind"), F.col("phone").alias("value"))
              .unionByName(variants.select(*MEMBER, F.lit("ssn").alias("kind"), F.col("ssn").alias("value")))
              .filter(F.col("value").isNotNull()))
    candidates = (values.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("rows"))
                  .filter(F.col("rows") >= min_members).select("kind", "value"))
    member = F.struct(*[F.col(c) for c in MEMBER])
    estimated = (values.join(candidates, ["kind", "value"], "left_semi")
                 .groupBy("kind", "value")
                 .agg(F.approx_count_distinct(member, rsd=relative_error).cast("double").alias("members")))
    return estimated.filter(F.col("members") >= min_members)
