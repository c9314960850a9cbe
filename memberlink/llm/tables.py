"""Reading the input tables, and values that several operators need."""

from __future__ import annotations

import functools
import os
import tempfile
import zipfile
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import memberlink
from memberlink.session import cut_lineage

#: Words are runs of anything but ASCII white space.
WHITE_SPACE = r"[ \t-\r]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


@functools.cache
def _package_file() -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="memberlink-"), "memberlink.zip")
    with zipfile.PyZipFile(path, "w") as package:
        package.writepy(os.path.dirname(memberlink.__file__))
    return path


def ship_package(spark: SparkSession) -> None:
    """Let workers import this package, so that its modules remember things from task to task."""
    if not any(file.endswith("/memberlink.zip") for file in spark.sparkContext.listFiles):
        spark.sparkContext.addPyFile(_package_file())


def map_in_arrow(rows: DataFrame, function: Callable, schema) -> DataFrame:
    """``rows.mapInArrow`` on workers that can import this package."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def words_of(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda word: word != "")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``: the smallest node reachable from it.

    Each round hooks every node onto the smallest label next to it and then
    follows that label's own label, so chains shrink by half. A round's labels are
    written to the shared work folder; only a count reaches Spark's driver.
    """
    edges = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                        .filter("a <> b").distinct())
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("component"))
    labels = cut_lineage(labels)
    while True:
        offered = (edges.join(labels.withColumnRenamed("node", "b"), "b")
                   .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("offer")))
        hooked = labels.join(offered, "node").select("node", F.least("component", "offer").alias("next"), "component")
        jumps = labels.select(F.col("node").alias("next"), F.col("component").alias("jump"))
        stepped = cut_lineage(hooked.join(jumps, "next").select(
            "node", F.least("next", "jump").alias("component"), (F.least("next", "jump") < F.col("component")).alias("moved")))
        labels = stepped.select("node", "component")
        if stepped.filter("moved").limit(1).count() == 0:
            return labels


def in_pairs_of_parts(rows: DataFrame, key: str, value: str, part_size: int) -> DataFrame:
    """Deal the rows of each ``key`` so that any two of them meet in some bounded group.

    A key with up to ``part_size`` rows is one group. A larger one is dealt by
    ``value`` into parts, and a row goes to the group ``(first, second)`` of every
    pair of parts that has its own ``part`` in it. Keys with a single row are left
    out, as they have nothing to meet.
    """
    sizes = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
             .select(key, F.ceil(F.col("size") / part_size).alias("parts")))
    dealt = rows.join(sizes, key).withColumn("part", F.pmod(F.xxhash64(F.lit("part"), value), F.col("parts")))
    met = dealt.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    return (met.withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other"))
            .drop("other", "parts"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)
