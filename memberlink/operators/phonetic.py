"""Phonetic enrichment: one Double Metaphone code per distinct name.

Names repeat heavily across variants, so the encoder runs once per distinct
name, in Arrow batches on the executors, and the codes are joined back. The
dictionary is an ordinary shuffle-joined table; adaptive execution broadcasts
it when its measured size is small.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlink.functions import metaphone

# Ship the encoder by value so Python workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(metaphone)


@F.pandas_udf(T.StringType())
def primary_metaphone(names: pd.Series) -> pd.Series:
    """Vectorised primary Double Metaphone code (at most four characters)."""
    encode = metaphone.primary_code
    return pd.Series([encode(n) if isinstance(n, str) else None for n in names], dtype=object)


def phonetic_dictionary(df: DataFrame, name_cols: tuple[str, ...] = ("first_name", "last_name")) -> DataFrame:
    """``(name, code)`` for each distinct non-null value of the given name columns."""
    names = (df.select(F.explode(F.array(*[F.col(c) for c in name_cols])).alias("name"))
             .filter(F.col("name").isNotNull())
             .distinct())
    return names.select("name", primary_metaphone("name").alias("code"))


def with_phonetic_codes(variants: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """Add ``last_code`` and ``first_code`` to every variant; NULL names keep NULL codes."""
    if dictionary is None:
        dictionary = phonetic_dictionary(variants)
    last = dictionary.select(F.col("name").alias("last_name"), F.col("code").alias("last_code"))
    first = dictionary.select(F.col("name").alias("first_name"), F.col("code").alias("first_code"))
    return (variants
            .join(last, "last_name", "left")
            .join(first, "first_name", "left")
            .select(*variants.columns, "last_code", "first_code"))
