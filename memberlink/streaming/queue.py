"""First-pass evidence kept current while the candidate queue arrives as a stream.

The queue is read with the file stream source; the person index and the
coded variants are fixed. Each queued pair is joined to the static rule rows
of its side-1 member and then to those of its side-2 member on the rule keys,
so every join is stream-to-static and the query keeps no state. Results go to
the Parquet file sink, whose commit log gives exactly-once output across
restarts; a reader deduplicates evidence rows with ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from memberlink.operators.extracts import candidate_pairs
from memberlink.operators.rules import EXACT_RULES, KEY_SLOTS, rule_rows
from memberlink.policy import Policy
from memberlink.schemas import EVIDENCE_COLUMNS, PAIR, TABLE_SCHEMAS
from memberlink.session import cut_lineage


def read_queue_stream(spark: SparkSession, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream queue rows from a Parquet table: one file, or a folder of part files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["candidate_pair"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    # As a pattern, because a stream takes a plain path for a folder.
    return reader.parquet(f"{table[:-1]}[{table[-1]}]")


def streaming_first_pass(queue: DataFrame, person: DataFrame, variants: DataFrame,
                         policy: Policy) -> DataFrame:
    """Evidence rows for streamed queue rows against fixed person and variant tables."""
    pairs = candidate_pairs(queue, person)
    # Written once, or every batch would derive the rule rows of the whole population again.
    rows = cut_lineage(rule_rows(variants, EXACT_RULES, policy, policy.blank_guard_pass1))
    carried = ["reason", *KEY_SLOTS, "attr"]
    side1 = (pairs.select(*PAIR, F.col("p1_tenant_id").alias("tenant_id"),
                          F.col("p1_member_sk").alias("member_sk"), "p2_tenant_id", "p2_member_sk")
             .join(rows, ["tenant_id", "member_sk"], "inner")
             .select(*PAIR, "p2_tenant_id", "p2_member_sk", *carried))
    side2 = rows.select(*[F.col(c).alias(f"r_{c}") for c in ["tenant_id", "member_sk", *carried]])
    cond = [side1["p2_tenant_id"] == side2["r_tenant_id"], side1["p2_member_sk"] == side2["r_member_sk"],
            side1["reason"] == side2["r_reason"]]
    cond += [side1[c].eqNullSafe(side2[f"r_{c}"]) for c in (*KEY_SLOTS, "attr")]
    return side1.join(side2, cond, "inner").select(*EVIDENCE_COLUMNS)


def start_first_pass_stream(queue: DataFrame, person: DataFrame, variants: DataFrame, policy: Policy,
                            sink_path: str, checkpoint_path: str,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream into a Parquet sink; restarts resume from ``checkpoint_path``."""
    writer = (streaming_first_pass(queue, person, variants, policy).writeStream
              .format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_first_pass_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current first-pass evidence: the committed sink rows, one per distinct row."""
    schema = "link_id bigint, match_id bigint, reason string, attr string"
    return spark.read.schema(schema).parquet(sink_path).distinct()
