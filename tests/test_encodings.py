"""Encoded identities against plain Python on small made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from memberlink.operators import encodings

KEY = b"made up for the test"
VARIANT = "tenant_id string, member_sk long, last_name string, first_name string, dob date, last_code string, first_code string"


@pytest.mark.parametrize("key", [b"", KEY, b"long" * 40])
def test_keyed_hash_is_the_standard_one(spark, key):
    texts = ["", "a", "déjà", "x" * 500]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(encodings.keyed_hash(key, F.col("t"))).collect()
    assert [row[0] for row in got] == [hmac.new(key, t.encode(), hashlib.sha256).hexdigest() for t in texts]


def _letters(name: str | None) -> str:
    return "".join(c for c in name or "" if c.isalpha()).lower()


def _bits(row) -> frozenset[int]:
    framed = [f"_{_letters(name)}_" for name in row[2:4]]
    pairs = {name[at:at + 2] for name in framed for at in range(len(name) - 1)}
    hashes = [hmac.new(KEY, f"pair|{row[4]}|{pair}".encode(), hashlib.sha256).hexdigest() for pair in pairs]
    return frozenset(int(h[k:k + 4], 16) % 1024 for h in hashes for k in range(0, 32, 4))


def _blocks(row) -> set:
    last, first = map(_letters, row[2:4])
    return {(row[4], row[5] or "", first[0]), (row[4], row[6] or "", last[0])}


@pytest.fixture(scope="module")
def people():
    chosen, names = random.Random(5), ["Katherine", "Catherine", "Kathrine", "Jonathan", "Jonathon", "Johnathan", "O'Brien", "OBrian", "Mañana", "X"]
    codes = {name: name[0].upper().replace("C", "K") for name in names}
    rows = []
    for k in range(160):
        last, first = chosen.choices(names, k=2)
        rows.append((str(k % 3), k // 2, last, first, dt.date(1900, 1, 1 + (k % 5 == 0)), codes[last], codes[first]))
    odd = [(None, "Jonathan", dt.date(1900, 1, 1)), ("--", "Jonathan", dt.date(1900, 1, 1)), ("Jonathan", "Katherine", None)]
    return rows + rows[:9] + [("9", k, last, first, born, "J", None) for k, (last, first, born) in enumerate(odd)]


@pytest.mark.parametrize("part_rows", [500, 7])
def test_links_are_those_of_all_pairs(spark, people, monkeypatch, part_rows):
    monkeypatch.setattr("memberlink.operators.audits.PART_ROWS", part_rows)
    known = [(row[:2], _bits(row), _blocks(row)) for row in people if row[4] and _letters(row[2]) and _letters(row[3])]
    first = {}
    for member, bits, _ in known:
        first[bits] = min(member, first.get(bits, member))
    want = {}

    def link(a, b, similarity):
        if a != b:
            want[min(a, b), max(a, b)] = max(similarity, want.get((min(a, b), max(a, b)), 0))

    for member, bits, _ in known:
        link(member, first[bits], 1.0)
    for (_, a, blocks_a), (_, b, blocks_b) in itertools.combinations(known, 2):
        similarity = 2 * len(a & b) / (len(a) + len(b))
        if a != b and blocks_a & blocks_b and similarity >= 0.8:
            link(first[a], first[b], similarity)
    encoded = encodings.encode_identities(spark.createDataFrame(people, VARIANT).withColumn("words", F.lit("clash")), KEY)
    got = {((row[0], row[1]), (row[2], row[3])): row[4] for row in encodings.similar_identities(encoded).collect()}
    assert got == pytest.approx(want) and {1.0} < set(want.values())


def test_nothing_encoded_nothing_linked(spark):
    encoded = encodings.encode_identities(spark.createDataFrame([], VARIANT), KEY)
    assert encoded.columns == ["member", "blocks", "words"]
    assert encodings.similar_identities(encoded).count() == 0


def test_encodings_depend_on_the_key_and_the_birth_date(spark):
    rows = [("1", 1, "Ash", "Kim", dt.date(2000, 1, day), "AX", "KM") for day in (1, 2)]
    variants = spark.createDataFrame(rows, VARIANT)
    found = [row for key in (KEY, b"other") for row in encodings.encode_identities(variants, key).collect()]
    assert len({tuple(row.words) for row in found}) == 4 and len({block for row in found for block in row.blocks}) == 8


def test_filters_stay_where_they_are_until_blocks_are_known_to_be_shared(spark, people):
    plan = encodings.similar_identities(encodings.encode_identities(spark.createDataFrame(people, VARIANT), KEY))._jdf.queryExecution().executedPlan().toString()
    carried = re.findall(r"Generate explode\(blocks#\d+\), \[([^\]]*)\]", plan)
    assert carried and not any("words" in columns for columns in carried)
