"""Likely duplicates hidden by a typing error in an SSN or a phone number.

Two numbers differ in exactly one digit if they are equal once that digit is masked. Each number is therefore listed once per
position with that position masked, and equal entries meet in a join; no number is compared with all others. Numbers are
compared before members are looked up, so a number that many members hold is masked once. Most name codes and birth dates
belong to one member, whose numbers are not masked at all.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlink.schemas import MEMBER

KINDS = ("ssn", "phone")
_BLOCK = ["kind", "last_code", "first_code", "dob"]


def digits_of(value: str) -> Column:
    """The digits of a stored number; null without any digit other than 0."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.when(digits.rlike("[1-9]"), digits)


def _crowded(known: DataFrame) -> DataFrame:
    """Rows whose name codes and birth date occur with several members and several numbers of a kind; no others can be near misses.

    A 64-bit code stands for these keys. Two of them with one code only mean that more rows are kept.
    """
    several = {column: F.min(column) < F.max(column) for column in (*MEMBER, *KINDS)}
    coded = known.dropna(subset=_BLOCK[1:]).withColumn("block", F.xxhash64(*_BLOCK[1:]))
    crowded = coded.groupBy("block").agg(reduce(Column.__or__, (several[key] for key in MEMBER)).alias("members"),
                                         reduce(Column.__or__, (several[kind] for kind in KINDS)).alias("numbers")).filter("members and numbers")
    return coded.join(crowded, "block", "left_semi")


def _numbers(known: DataFrame, *columns: str) -> DataFrame:
    """Distinct ``columns``, ``member``, ``kind`` and ``value`` of every number in ``known``."""
    number = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in KINDS)))
    numbers = known.select(*columns, F.struct(*MEMBER).alias("member"), number.alias("number")).select(*columns, "member", "number.*")
    return numbers.filter("value is not null").distinct()


def near_miss_identifiers(variants: DataFrame, materialize: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Members with equal name codes and birth date whose numbers of a kind differ in one digit.

    Members that have any number of that kind in common are left out for it. ``materialize`` writes the few numbers to compare.
    """
    known = variants.select(*MEMBER, *_BLOCK[1:], *(digits_of(kind).alias(kind) for kind in KINDS))
    blocked = materialize(_numbers(_crowded(known), *_BLOCK[1:]))
    masked = blocked.select(*_BLOCK, "value").distinct().withColumn("position", F.explode(F.expr("sequence(1, length(value))"))).withColumn(
        "rest", F.expr("concat(left(value, position - 1), '*', substring(value, position + 1))"))
    near = (masked.withColumnRenamed("value", "one").join(masked.withColumnRenamed("value", "two"), [*_BLOCK, "position", "rest"])
            .filter("one < two").select(*_BLOCK, "one", "two"))
    held = blocked.select(*_BLOCK, "value", "member")
    pairs = near
    for side in ("one", "two"):
        pairs = pairs.join(held.withColumnsRenamed({"value": side, "member": f"member_{side}"}), [*_BLOCK, side])
    ordered = F.col("member_one") < F.col("member_two")
    x, y, value_x, value_y = (F.when(ordered, F.col(a)).otherwise(F.col(b)).alias(name) for a, b, name in (
        ("member_one", "member_two", "x"), ("member_two", "member_one", "y"), ("one", "two", "value_x"), ("two", "one", "value_y")))
    found = pairs.filter("member_one <> member_two").select("kind", x, y, value_x, value_y).distinct()
    near_members = found.select(F.explode(F.array("x", "y")).alias("member")).select("member.*").distinct()
    numbers = _numbers(known.join(near_members, MEMBER[::-1], "left_semi"))
    shared = (found.select("kind", "x", "y").distinct().join(numbers.withColumnRenamed("member", "x"), ["kind", "x"])
              .join(numbers.withColumnRenamed("member", "y"), ["kind", "y", "value"], "left_semi").select("kind", "x", "y").distinct())
    sides = [F.col(f"{side}.{key}").alias(f"{key}_{side}") for side in ("x", "y") for key in MEMBER]
    return found.join(shared, ["kind", "x", "y"], "left_anti").select("kind", *sides, "value_x", "value_y")
