"""Recent claim-line counts per member and NPI, kept current as claim lines stream in.

Claim lines are read with the file stream source and joined to the fixed claim
headers and provider directory. The count per (tenant, member, NPI) is a
streaming aggregation whose state store is checkpointed with the source
offsets, so a restart resumes without loss or double counting. Each trigger
appends the keys it changed, tagged with the trigger's batch id, to a Parquet
table; the current count of a key is its row with the highest batch id. A
replayed batch writes identical rows, which the reader collapses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from memberlink.operators.extracts import claim_provider_counts
from memberlink.schemas import TABLE_SCHEMAS

COUNT_SCHEMA = "tenant_id string, member_sk bigint, npi string, claim_lines bigint, batch_id bigint"


def read_claim_line_stream(spark: SparkSession, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream claim lines from a Parquet table: one file, or a folder of part files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["claim_line"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    # As a pattern, because a stream takes a plain path for a folder.
    return reader.parquet(f"{table[:-1]}[{table[-1]}]")


def streaming_claim_counts(lines: DataFrame, claim: DataFrame, provider: DataFrame,
                           as_of: dt.datetime, lookback_years: int = 1) -> DataFrame:
    """Running count of qualifying lines per (tenant_id, member_sk, npi)."""
    return claim_provider_counts(claim, lines, provider, as_of, lookback_years)


def start_claim_count_stream(counts: DataFrame, sink_path: str, checkpoint_path: str,
                             available_now: bool = True) -> StreamingQuery:
    """Start the aggregation; each trigger appends its changed keys to ``sink_path``.

    The sink starts as an empty table, so it can be read before any line arrives.
    """
    counts.sparkSession.createDataFrame([], COUNT_SCHEMA).write.mode("append").parquet(sink_path)

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(sink_path))

    writer = (counts.writeStream.outputMode("update").foreachBatch(append_changes)
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_claim_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current counts: for each key, the row written by its latest batch."""
    rows = spark.read.schema(COUNT_SCHEMA).parquet(sink_path)
    return (rows.groupBy("tenant_id", "member_sk", "npi")
            .agg(F.max_by("claim_lines", "batch_id").alias("claim_lines")))
