"""CSV output of the decision lists.

Spark trims values when writing CSV unless told otherwise, so both trimming
options are turned off; NULL is written as ``NA``. Each list is a folder of
part files with a header row, and a rerun replaces the previous run's files.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {"header": "true", "nullValue": "NA", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write one headed CSV dataset, replacing an earlier one at ``path``."""
    # A file with line breaks in its values is read by a single task, so files are kept small.
    df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=1_000_000).csv(path)


def write_decisions(lists: Mapping[str, DataFrame], path: str) -> dict[str, str]:
    """Write each named list (merge, ignore, delete) to ``path/<name>``; return the folders."""
    folders = {}
    for name, df in lists.items():
        folder = os.path.join(path, name)
        write_csv(df, folder)
        folders[name] = folder
    return folders


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV dataset back as text, keeping spaces, line breaks and the ``NA`` token as written."""
    return (spark.read.options(header="true", inferSchema="false", ignoreLeadingWhiteSpace="false",
                               ignoreTrailingWhiteSpace="false", nullValue="\u0000", multiLine="true")
            .csv(path))


def read_decisions(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """``(list, link_id, match_id)`` for every written data row of every list."""
    frames = [read_csv_text(spark, folder).select(
        F.lit(name).alias("list"), F.col("link_id").cast("bigint").alias("link_id"),
        F.col("match_id").cast("bigint").alias("match_id")) for name, folder in folders.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
