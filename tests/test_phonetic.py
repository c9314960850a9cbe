"""The phonetic dictionary agrees with an independent Double Metaphone encoder.

The Apache Commons Codec encoder ships with Spark and is reached through the
session's JVM gateway; it is used only here, as a second opinion.
"""

from __future__ import annotations

import pytest
from memberlink.operators import phonetic
from memberlink.plans import jobs
from tests.conftest import data_dir, table_folders

# Hand-picked spellings that reach the rarer branches of the algorithm.
EDGE_NAMES = ["", "   ", "\t", "123", "-", "O'Brien", "Çelik", "Muñoz", "José", "José", "ÅSA", "Ñ", "ç",
              "SCHMIDT", "XAVIER", "CAESAR", "GHISLANE", "MACGREGOR", "McHugh", "Thompson", "WRIGHT", "Zhang",
              "tschirky", "Jankelowicz", "bacchus", "edgar", "Gnocchi", "Wagner", "Womo", "Arnoff",
              "Filipowicz", "Smith-Jones-Van-Der-Berg-Hyphenated", "  smith ", "SMITH", "Catherine", "Kathryn"]


@pytest.fixture(scope="module")
def encoder(spark):
    return spark._jvm.org.apache.commons.codec.language.DoubleMetaphone()


@pytest.mark.parametrize("root", table_folders() + [data_dir("sf0.01")])
def test_dictionary_job_matches_encoder(spark, encoder, root):
    rows = jobs.phonetic_dictionary(spark, root).collect()
    names = [r["name"] for r in rows]
    assert len(names) == len(set(names)), "one row per distinct name"
    for row in rows:
        assert row["code"] == encoder.doubleMetaphone(row["name"]), row["name"]


def test_null_names_keep_their_rows(spark):
    variants = spark.createDataFrame(
        [("2", 1, None, "Ann"), ("2", 2, "Lee", None), ("2", 3, "  ", "Bo"), ("2", 4, "Lee", "Ann")],
        "tenant_id string, member_sk bigint, last_name string, first_name string")
    coded = {r["member_sk"]: (r["last_code"], r["first_code"])
             for r in phonetic.with_phonetic_codes(variants).collect()}
    assert coded == {1: (None, "AN"), 2: ("L", None), 3: (None, "P"), 4: ("L", "AN")}


def test_dictionary_encodes_each_name_once(spark):
    plan = phonetic.phonetic_dictionary(
        spark.createDataFrame([("A", "B")] * 5, "first_name string, last_name string")
    )._jdf.queryExecution().executedPlan().toString()
    # The Python encoder runs after the distinct names are found, in Arrow batches.
    assert "ArrowEvalPython" in plan
    assert phonetic.phonetic_dictionary(spark.createDataFrame(
        [("A", "B")] * 5, "first_name string, last_name string")).count() == 2
