"""Bounded samples of labelled texts, for classifiers that are fitted in one process."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlink.session import cut_lineage


def is_held_out(id_column: str = "doc_id") -> Column:
    """Whether a row is kept from training, to measure on: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(documents: DataFrame, grades: DataFrame, per_grade: int) -> list[tuple[str, int]]:
    """Up to ``per_grade`` training texts of each grade, chosen by the hash of their ids.

    ``grades`` has ``doc_id, grade``; rows with a null in either are left out, and so
    are held-out ones.
    """
    training = grades.filter("doc_id is not null and grade is not null").filter(~is_held_out())
    # Ranked in groups first, so that no task ranks a whole grade.
    order = F.xxhash64("doc_id"), "doc_id"
    groups = Window.partitionBy("grade", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    few = training.withColumn("rank", F.row_number().over(groups)).filter(F.col("rank") <= per_grade)
    chosen = (few.withColumn("rank", F.row_number().over(Window.partitionBy("grade").orderBy(*order)))
              .filter(F.col("rank") <= per_grade).select("doc_id", "grade"))
    texts = documents.join(cut_lineage(chosen), "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "grade")
    return [(row.text, row.grade) for row in sorted(texts.collect(), key=lambda row: (row.doc_id, row.text, row.grade))]
