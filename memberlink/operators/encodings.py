"""Likely duplicates among databases that do not show each other names or birth dates.

The databases agree on a secret key. For each identity version of a member, a database gives away a Bloom filter of the
letter pairs in both names and two block keys (shortened to 64 bits), all made by HMAC-SHA256 under that key. The share of bits that two filters
have in common is close to the share of letter pairs that the names do. The birth date is part of every hash: the same name
has other bits under another date, so common names can't be told by how often a filter occurs, and only members with equal
birth dates are comparable. Names typed into each other's field still agree.

Filters are compared where one name sounds alike and the other starts with the same letter. Equal filters count as one, so a
placeholder birth date held by many members costs as much as its different names. An identity without birth date, or
with a name that is missing or has no letter, is not encoded.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlink.operators import audits
from memberlink.schemas import MEMBER

#: Bits of a filter, held in 64-bit words, and the bits that one letter pair sets.
FILTER_BITS, BITS_PER_PAIR = 1024, 8
#: Share of bits in common (twice the common ones by the sum of both) from which two identities are likely one person.
LEAST_SIMILARITY = 0.8


def keyed_hash(key: bytes, message: Column) -> Column:
    """HMAC-SHA256 of a text as lowercase hex."""
    padded = (sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ mask for byte in padded)) for mask in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(message, "UTF-8")), 256))), 256)


def _letters(name: str) -> Column:
    return F.lower(F.regexp_replace(name, r"[^\p{L}]", ""))


def _letter_pairs(letters: Column) -> Column:
    """Every two neighbouring letters, the ends of the name counting as one."""
    framed = F.concat(F.lit("_"), letters, F.lit("_"))
    return F.transform(F.sequence(F.lit(1), F.length(letters) + 1), lambda at: F.substring(framed, at, F.lit(2)))


def _filter_words(hashes: Column) -> Column:
    """The filter as 64-bit words: every four hex digits of a hash name a bit, up to ``BITS_PER_PAIR``."""
    bits = F.array_distinct(F.flatten(F.transform(hashes, lambda h: F.array(*(
        F.pmod(F.conv(F.substring(h, 4 * k + 1, 4), 16, 10).cast("int"), F.lit(FILTER_BITS)) for k in range(BITS_PER_PAIR))))))

    def words(found: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(FILTER_BITS // 64 - 1)), lambda word: F.aggregate(
            F.filter(found, lambda bit: F.shiftright(bit, 6) == word), F.lit(0).cast("long"),
            lambda total, bit: total.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63))))))

    # As the only element of an array, the bits are computed once instead of once per word.
    return F.get(F.transform(F.array(bits), words), F.lit(0))


def encode_identities(variants: DataFrame, key: bytes) -> DataFrame:
    """What a database gives away: ``member, blocks, words`` for each different identity that can be encoded."""
    names = variants.select(*MEMBER, "dob", "last_code", "first_code", _letters("last_name").alias("last"), _letters("first_name").alias("first"))
    known = names.filter("dob is not null and last <> '' and first <> ''").distinct()
    born = F.date_format("dob", "yyyy-MM-dd")
    pairs = F.array_distinct(F.concat(_letter_pairs(F.col("last")), _letter_pairs(F.col("first"))))
    blocks = [F.xxhash64(keyed_hash(key, F.concat_ws("|", F.lit("block"), born, F.coalesce(sound, F.lit("")), F.left(start, F.lit(1)))))
              for sound, start in ((F.col("last_code"), F.col("first")), (F.col("first_code"), F.col("last")))]
    hashes = F.transform(pairs, lambda pair: keyed_hash(key, F.concat_ws("|", F.lit("pair"), born, pair)))
    return known.select(F.struct(*MEMBER).alias("member"), F.array(*blocks).alias("blocks"), _filter_words(hashes).alias("words"))


def _n_bits(words: Column) -> Column:
    return F.aggregate(words, F.lit(0), lambda total, word: total + F.bit_count(word))


def similar_identities(encoded: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Links between members whose encodings are similar, with the greatest ``similarity`` of any two of theirs.

    Members with equal encodings are each linked to the first of them, which stands for all of them in links to other encodings.
    A value that many members share thus makes one link per member, and chains of links still join all that are similar.
    """
    # Filters are long, so a 128-bit code stands for each until those that share a block are known.
    code = F.struct(*(F.xxhash64(F.lit(seed), "words").alias(f"code{seed}") for seed in (1, 2)))
    encoded = encoded.withColumn("code", code)
    different = encoded.groupBy("code").agg(F.min("member").alias("first"), F.first("words").alias("words"))
    equal = encoded.select("code", "member").join(different.select("code", "first"), "code").select(
        F.col("first").alias("one"), F.col("member").alias("two"), F.lit(1.0).alias("similarity"))
    in_block = encoded.select("code", F.explode("blocks").alias("block")).repartition("block").distinct()
    shared = in_block.groupBy("block").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(
        "block", F.ceil(F.col("n") / audits.PART_ROWS).alias("parts"))
    blocked = in_block.join(shared, "block").join(different, "code").withColumn("n_bits", _n_bits(F.col("words")))
    # Each encoding of a large block meets the whole block in the task of its part.
    one = blocked.select("block", F.pmod(F.xxhash64("words"), "parts").alias("part"), F.struct("words", "first", "n_bits").alias("a"))
    two = blocked.select("block", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.struct("words", "first", "n_bits").alias("b"))
    both = F.aggregate(F.zip_with("a.words", "b.words", lambda x, y: F.bit_count(x.bitwiseAND(y))), F.lit(0), lambda total, n: total + n)
    bits = F.col("a.n_bits") + F.col("b.n_bits")
    # Filters of too different sizes can't be similar, which is told without comparing them.
    may_pass = 2 * F.least("a.n_bits", "b.n_bits") >= least * bits
    near = (one.join(two, ["block", "part"]).filter((F.col("a.words") < F.col("b.words")) & may_pass)
            .select(F.col("a.first").alias("one"), F.col("b.first").alias("two"), (2 * both / bits).alias("similarity"))
            .filter(F.col("similarity") >= least))
    x, y = F.least("one", "two"), F.greatest("one", "two")
    links = equal.unionByName(near).filter("one <> two").groupBy(x.alias("x"), y.alias("y")).agg(F.max("similarity").alias("similarity"))
    return links.select(*(F.col(f"{side}.{key}").alias(f"{key}_{side}") for side in ("x", "y") for key in MEMBER), "similarity")
