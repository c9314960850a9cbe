"""Coverage of real persons: claims checked on their service dates, and unbroken periods.

A person's members may be covered under different tenants and records. A member outside ``persons`` is a person alone.
Deleted, undated and inverted spans cover nothing; any line of business counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlink.schemas import MEMBER


def _with_person(rows: DataFrame, persons: DataFrame) -> DataFrame:
    return rows.join(persons, "member", "left").withColumn("person", F.coalesce("person", "member"))


def covered_spans(coverage: DataFrame) -> DataFrame:
    """``member, eff_date, term_date`` of spans in force; both ends are covered days."""
    spans = coverage.filter("deleted_ind = 'N' and eff_date <= term_date")
    return spans.select(F.struct(*MEMBER).alias("member"), "eff_date", "term_date")


def coverage_at_service(claim: DataFrame, coverage: DataFrame, persons: DataFrame) -> DataFrame:
    """Each claim with the member whose coverage was in force on the service date: its own, else the person's smallest other one.

    Spans meet claims by person and year, so a person's claims are compared only with spans of the same year.
    """
    claims = claim.select("claim_sk", F.struct(*MEMBER).alias("member"), "service_date").distinct()
    claims = _with_person(claims, persons).withColumn("year", F.year("service_date"))
    spans = _with_person(covered_spans(coverage).distinct(), persons).withColumnRenamed("member", "covering").join(
        claims.select("person", "year").distinct(), "person").filter("year between year(eff_date) and year(term_date)")
    covers = F.col("service_date").between(F.col("eff_date"), F.col("term_date"))
    best = F.min(F.when(covers, F.struct((F.col("covering") != F.col("member")).alias("is_other"), "covering"))).alias("best")
    checked = claims.join(spans, ["person", "year"], "left").groupBy("claim_sk", "member", "service_date").agg(best)
    covered_by = F.when(F.col("best").isNull(), "none").when(F.col("best.is_other"), "other").otherwise("own")
    return checked.select("claim_sk", "member.*", "service_date", covered_by.alias("covered_by"),
                          *(F.col(f"best.covering.{key}").alias(f"covering_{key}") for key in MEMBER))


def person_coverage(coverage: DataFrame, persons: DataFrame) -> DataFrame:
    """Unbroken periods of each person's coverage, the members covered in them, and the days without any before them.

    Spans of one start may come in any order, and more than once: only the first of them can begin a period.
    """
    person = [f"person_{key}" for key in reversed(MEMBER)]
    spans = _with_person(covered_spans(coverage), persons).select(
        *(F.col(f"person.{key}").alias(f"person_{key}") for key in MEMBER), "member", "eff_date", "term_date")
    by_start = Window.partitionBy(*person).orderBy("eff_date")
    before = F.max("term_date").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.datediff("eff_date", "before") > 1, F.lit(True)).cast("int")
    periods = (spans.withColumn("before", before)
               .withColumn("period", F.sum(starts).over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy(*person, "period").agg(F.min("eff_date").alias("start_date"), F.max("term_date").alias("end_date"),
                                                F.count_distinct("member").alias("members")))
    last_end = F.lag("end_date").over(Window.partitionBy(*person).orderBy("period"))
    return periods.select(*(F.col(f"person_{key}").alias(key) for key in MEMBER), "start_date", "end_date", "members",
                          (F.datediff("start_date", last_end) - 1).cast("long").alias("gap_days"))
