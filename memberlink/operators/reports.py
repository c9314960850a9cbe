"""Evidence summaries and the wide per-pair reports.

A report has one row per pair with evidence and one column per reason. The
summarised value of a reason is NULL if any of its evidence values is NULL,
else the greatest value in byte order. Reports are computed by a single
conditional aggregation per pair, so summarising and pivoting share one shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlink.schemas import PAIR, PAIR_MEMBER_KEYS


def _summary(attr: Column, present: Column) -> Column:
    """Greatest ``attr`` over rows where ``present`` holds, NULL if any such value is NULL."""
    rows = F.count(F.when(present, F.lit(1)))
    values = F.count(F.when(present, attr))
    return F.when(rows == values, F.max(F.when(present, attr)))


def summarise_evidence(evidence: DataFrame) -> DataFrame:
    """One row per (pair, reason) with its summarised value."""
    return (evidence.groupBy(*PAIR, "reason")
            .agg(_summary(F.col("attr"), F.lit(True)).alias("attr")))


def evidence_report(evidence: DataFrame, pairs: DataFrame, reasons: list[str]) -> DataFrame:
    """Pivot evidence to one column per reason and append both members' keys.

    Every listed reason gets a column, NULL where it did not fire. A pair can
    have NULL in every column and still be in the report.
    """
    wide = evidence.groupBy(*PAIR).agg(
        *[_summary(F.col("attr"), F.col("reason") == F.lit(r)).alias(r) for r in reasons])
    return wide.join(pairs.select(*PAIR, *PAIR_MEMBER_KEYS), PAIR, "inner").select(
        *PAIR, *reasons, *PAIR_MEMBER_KEYS)


def stack_reports(reports: list[DataFrame], reasons: list[str]) -> DataFrame:
    """Stack reports with different reason columns, filling absent reasons with NULL."""
    aligned = []
    for report in reports:
        cols = [F.col(r) if r in report.columns else F.lit(None).cast("string").alias(r)
                for r in reasons]
        aligned.append(report.select(*PAIR, *cols, *PAIR_MEMBER_KEYS))
    return reduce(DataFrame.unionByName, aligned)


def outcome_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Pairs of a later run whose outcome differs from the earlier run's, which is null for pairs queued since."""
    renamed = [outcomes.select(*PAIR, F.col("outcome").alias(name)) for outcomes, name in ((before, "outcome_before"), (after, "outcome_after"))]
    return (renamed[1].join(renamed[0], PAIR, "left").filter(~F.col("outcome_before").eqNullSafe(F.col("outcome_after")))
            .select(*PAIR, "outcome_before", "outcome_after"))


def members_by_output(outcomes: DataFrame, pairs: DataFrame, prescriber: DataFrame, audits: dict[str, DataFrame]) -> DataFrame:
    """``output`` and both members, for every outcome, prescriber match and audit hit of a run, once each."""
    keys = ["tenant_id_1", "member_sk_1", "tenant_id_2", "member_sk_2"]
    paired = outcomes.select(*PAIR, F.col("outcome").alias("output")).unionByName(prescriber.select(*PAIR, F.lit("prescriber").alias("output")))
    paired = paired.join(pairs.select(*PAIR, *PAIR_MEMBER_KEYS), PAIR).select(
        "output", "p1_tenant_id", "p1_member_sk", "p2_tenant_id", "p2_member_sk").toDF("output", *keys)
    hits = [hits.select(F.lit(name).alias("output"), "tenant_id_x", "member_sk_x", "tenant_id_y", "member_sk_y").toDF("output", *keys)
            for name, hits in audits.items()]
    return reduce(DataFrame.unionByName, hits, paired).distinct()
