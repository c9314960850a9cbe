"""Outcomes of queued pairs, kept current as claim lines stream in.

A new claim line can do two things to a pair that no exact rule confirmed: show that its members have recent claims at all,
or complete a provider match, which makes the pair a MERGE. Neither is ever undone, so nothing else of the run needs to be
repeated. The stream counts the lines of both members per pair and provider; the state store holds these counts and is
checkpointed with the source offsets. Each trigger appends the pairs it touched to a Parquet table. As marks only turn on,
the reader takes the greatest of each pair, and a batch that is replayed changes nothing.

The claims' headers, providers and everything else about the pairs are as they were when the stream started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from memberlink.operators.extracts import encounter_lines
from memberlink.policy import Policy
from memberlink.schemas import PAIR

MARK_SCHEMA = "link_id bigint, match_id bigint, confirmed boolean"


def streaming_pair_counts(lines: DataFrame, claims_of_pairs: DataFrame) -> DataFrame:
    """Running counts ``lines_1`` and ``lines_2`` of both members' claim lines, per pair and provider."""
    return (encounter_lines(lines).join(claims_of_pairs, ["source_id", "claim_sk"], "inner").groupBy(*PAIR, "npi", "alike", "is_pcp")
            .agg(*(F.count_if(F.col("side") == side).alias(f"lines_{side}") for side in (1, 2))))


def start_outcome_stream(counts: DataFrame, policy: Policy, sink_path: str, checkpoint_path: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the counts; each trigger appends the pairs with new claim lines, and whether a provider confirms them.

    The policy must let primary-care matches leave the cascade at once and compare them with claims, so that each pair has one outcome.
    """
    if not policy.pcp_leaves_at_once or policy.pcp_left != "claims":
        raise ValueError("outcomes can only be kept current if primary-care matches rest on claims and leave at once")
    counts.sparkSession.createDataFrame([], MARK_SCHEMA).write.mode("append").parquet(sink_path)
    both = F.least("lines_1", "lines_2") >= policy.min_claim_lines
    confirmed = F.col("alike") & (both | F.col("is_pcp") & (F.col("lines_1") > 0))

    def append_marks(batch: DataFrame, _: int) -> None:
        batch.groupBy(*PAIR).agg(F.bool_or(confirmed).alias("confirmed")).write.mode("append").parquet(sink_path)

    writer = counts.writeStream.outputMode("update").foreachBatch(append_marks).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_outcomes(spark: SparkSession, without_claims: DataFrame, sink_path: str) -> DataFrame:
    """``(link_id, match_id, outcome)`` of every pair, by all claim lines that have arrived."""
    marks = spark.read.schema(MARK_SCHEMA).parquet(sink_path).groupBy(*PAIR).agg(F.bool_or("confirmed").alias("confirmed"))
    outcome = (F.when(~F.col("is_open"), F.col("outcome")).when(F.col("confirmed").isNull(), "no_activity")
               .when(F.col("confirmed"), "merge").otherwise(F.col("outcome")))
    return without_claims.join(marks, PAIR, "left").select(*PAIR, outcome.alias("outcome"))
