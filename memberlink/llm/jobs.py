"""Ready-made jobs over a folder of Parquet tables; each takes ``(spark, folder)``.

``TOKENIZER_DIR`` names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlink.llm import (collocations, ordinal_quality, outliers, packing, personal_data, simhash, site_text, source_mix, token_files,
                            toxicity, vector_forest, word_pieces)
from memberlink.llm.tables import table
from memberlink.session import fresh_path

#: Sources take these weights in turn, in the order of their names.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file by its name."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_sequence_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place and checksum."""
    out = fresh_path(spark, "token-files")
    files = token_files.write_token_files(table(spark, folder, "documents"), out, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_digests(files, out).withColumnRenamed("id", "doc_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document id of its near-duplicate group."""
    found = simhash.near_duplicate_texts(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every token piece of every document with its place in a 1024-token training sequence."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    return source_mix.mix_sources(table(spark, folder, "documents"), SOURCE_WEIGHTS).drop("copies")


def quality_checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether quality rules keep it."""
    checked = outliers.quality_verdicts(table(spark, folder, "documents"), F.col("doc_id"))
    return checked.withColumnRenamed("document", "doc_id")


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: counts by kind, all spans, and a hash of those found by pattern."""
    found = personal_data.sanitised_texts(table(spark, folder, "documents"), F.col("doc_id"))
    patterns = personal_data.KINDS[:4]

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    by_pattern = F.filter("spans", lambda span: span["kind"] < len(patterns))
    return found.select(F.col("document").alias("doc_id"), *(count(k).alias(f"n_{name}") for k, name in enumerate(patterns)),
                        F.sha2(personal_data.span_list(by_pattern), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of links at 0.95 cosine or more and its component; the component's first vector is kept."""
    found = vector_forest.similar_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return site_text.main_texts(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality of every document: 0 for junk, 1 for readable but toxic texts, 2 for good ones.

    Documents likelier readable than junk are kept.
    """
    labels = table(spark, folder, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    graded = ordinal_quality.expected_grades(table(spark, folder, "documents"), labels.select("doc_id", grade.alias("grade")), 3)
    readable = F.get("tails", F.lit(0))
    return graded.select("doc_id", "held_out", "expected_grade", readable.alias("p_readable"),
                         F.get("tails", F.lit(1)).alias("p_good"), (readable >= 0.5).alias("kept"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, and whether it is taken for toxic."""
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("grade"))
    scored = toxicity.toxicity_scores(table(spark, folder, "documents"), labels)
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.collocations(table(spark, folder, "documents"))


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a SentencePiece model, decode it again, and return checksums of both."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = word_pieces.decode_texts(word_pieces.encode_texts(table(spark, folder, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", "ids"), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
