"""From raw documents to packed training sequences, in five stages.

``run(spark, folder)`` reads the ``documents`` table of a folder. Each stage's result is
written as a table to the shared work folder and read again by the next, so a lost
executor costs no more than the stage at hand. All stages but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlink.llm import outliers, packing, personal_data, simhash, source_mix
from memberlink.llm.jobs import SOURCE_WEIGHTS, tokenizer_file
from memberlink.llm.tables import table
from memberlink.session import cut_lineage


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quality rules reject."""
    return outliers.quality_verdicts(docs, F.struct(*docs.columns)).filter("kept").select("document.*")


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as ``document``, under a ``key`` that tells texts apart where ids are missing or repeated."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), F.struct(*docs.columns).alias("document"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, once if its row is repeated."""
    rows = _keyed(docs)
    found = simhash.near_duplicate_texts(rows, id_column="key", text_column="document.text")
    keys = cut_lineage(found.groupBy("key").agg(F.first("component_id").alias("component_id"), F.count(F.lit(1)).alias("n"))
                       .filter("key <> component_id or n > 1"))
    repeated = rows.join(keys.filter("key = component_id"), "key", "left_semi").dropDuplicates(["key"])
    return rows.join(keys, "key", "left_anti").unionByName(repeated).select("document.*")


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and terms that give it away, by placeholders; ``n_chars`` follows."""
    cleaned = personal_data.sanitised_texts(docs, F.struct(*docs.columns))
    new = {"text": F.when(F.col("document.text").isNotNull(), F.col("clean_text")),
           "n_chars": F.when(F.size("spans") > 0, F.length("clean_text").cast("long")).otherwise(F.col("document.n_chars"))}
    return cleaned.select(*(new.get(name, F.col(f"document.`{name}`")).alias(name) for name in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words; equal rows fare alike."""
    rows = _keyed(docs)
    mix = source_mix.mix_sources(rows, SOURCE_WEIGHTS, id_column="key", text_column="document.text", source_column="document.source")
    copies = mix.filter("copies > 0").groupBy("key").agg(F.max("copies").alias("copies"))
    return rows.join(copies, "key").withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every token piece of the mix in a training sequence."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
