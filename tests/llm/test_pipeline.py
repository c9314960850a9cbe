"""The stages of the corpus pipeline on rows with missing ids, repeated ids and repeated rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from memberlink.session import cut_lineage


def _prose(seed: int, words: int = 80) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghijklmnop", k=chosen.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Made up for the test: text 1 under three ids and in equal rows, id 5 with two texts, texts without an id."""
    rows = [(3, 1), (3, 1), (4, 1), (5, 1), (5, 2), (None, 3), (None, 3), (None, 4), (6, 5)]
    return cut_lineage(spark.createDataFrame([(doc, _prose(text), "en", "s", text, "clash") for doc, text in rows],
                                             "doc_id long, text string, lang string, source string, key int, copies string"))


def test_one_document_of_each_group_stays(spark, odd_documents):
    kept = corpus_pipeline.drop_near_duplicates(spark, odd_documents, "")
    assert kept.columns == odd_documents.columns
    assert sorted((row.key, row.doc_id) for row in kept.collect()) == [(1, 3), (2, 5), (3, None), (4, None), (5, 6)]


def test_mix_repeats_no_row_more_than_twice(spark, odd_documents):
    mixed = corpus_pipeline.mix_sources(spark, odd_documents, "")
    assert mixed.columns == odd_documents.columns
    counts = {(row.doc_id, row.key): row["count"] for row in mixed.groupBy("doc_id", "key").count().collect()}
    assert all(n <= (4 if key in ((3, 1), (None, 3)) else 2) for key, n in counts.items())
    assert {key for _, key in counts} == {1, 2, 3, 4, 5}


def test_empty_table_passes_every_stage(spark, odd_documents):
    docs = odd_documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0
