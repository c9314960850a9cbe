"""Collocations: phrases of two or three words that stand together more often than their parts suggest.

Counts of words, pairs and triples are kept as sorted streams. In prefix order a word is followed by
all pairs and triples that start with it, and a pair by its triples; in suffix order the same
holds for how phrases end. One pass over each order therefore gives every phrase the counts of its first and of its
last words, and every pair the count of the commonest triple around it. No count is looked up in a hash table.

A phrase's score for a cut is ``1000000 * a² / (l * r)``, rounded down, where ``a`` counts the phrase, ``l`` the part before
the cut and ``r`` the part after it; its lowest score counts. Phrases never run over punctuation or line breaks.
Counts cover every place of every whole text, are kept per language, and are exact. A null text is empty, a null language is
``und``, and rows with equal ids are texts of their own.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlink.llm.tables import map_in_arrow
from memberlink.session import cut_lineage

#: Phrases that start or end with one word and are taken on by one task.
PART_SIZE = 200_000
#: Bytes of text whose phrases a task counts before it hands the counts on.
COUNTED_BYTES = 16_000_000

WORDS = ["w1", "w2", "w3"]
# Lower-cases ASCII, and marks the end of a piece by a byte that no text has.
_END = b"\xff"
# Ends the words of a key; no word has it.
_KEY_END = "\n"
_BYTES = bytes.maketrans(bytes(range(0x41, 0x5B)) + b".,;:!?\n\x0b\x0c\r", bytes(range(0x61, 0x7B)) + 10 * _END)


class _WordNumbers(dict):
    """Numbers words in the order in which they are met, after the end mark's 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _counted(words: _WordNumbers, places: np.ndarray, lang: str) -> Iterator[pa.RecordBatch]:
    """Rows of a key, a third word and their count, in the order of the words' numbers; a key is one or two words and the language.

    There is a row for each single word, and for each word with the two after it or, at the end of a piece, the one
    after it. A row without words counts all words.
    """
    text, n_words = pa.array([b"", *list(words)[1:]], pa.binary()).cast(pa.string()), len(words)

    def rows(keys: pa.Array, key: np.ndarray, third: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for part in (slice(at, at + 50_000) for at in range(0, len(n), 50_000)):
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(key[part])), text.take(pa.array(third[part])), pa.array(n[part])],
                                             names=["key", "third", "n"])

    def keys(*parts: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(pc.binary_join_element_wise(*parts, " "), lang, _KEY_END)

    single, n_single = np.unique(places[places > 0], return_counts=True)
    nothing = np.zeros_like(single)
    yield from rows(keys(text[:1]), nothing[:1], nothing[:1], n_single.sum(keepdims=True)[:len(single)])
    yield from rows(keys(text), single, nothing, n_single)
    has_next = (places[:-2] > 0) & (places[1:-1] > 0)
    # Pairs are numbered first, so that codes of triples stay within 64 bits.
    pairs, pair = np.unique((places[:-2] * n_words + places[1:-1])[has_next], return_inverse=True)
    triples, n_triples = np.unique(pair * n_words + places[2:][has_next], return_counts=True)
    first, second = np.divmod(pairs, n_words)
    yield from rows(keys(text.take(pa.array(first)), text.take(pa.array(second))), *np.divmod(triples, n_words), n_triples)


def phrase_counts(documents: DataFrame, least: int, lang_column: str, text_column: str) -> DataFrame:
    """``lang, phrase, n`` of every word, pair and triple met ``least`` times or more; the empty phrase counts all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, places, held = _WordNumbers({_END: 0}), defaultdict(lambda: array("q", [0])), 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, numbers in places.items():
                numbers.append(0)
                yield from _counted(words, np.frombuffer(numbers, np.int64), lang)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = (text.as_py() or b"").translate(_BYTES)
                places[lang].extend(map(words.__getitem__, found.replace(_END, b" \xff ").split()))
                places[lang].append(0)
                held += len(found)
                if held > COUNTED_BYTES:
                    yield from counted()
                    words, held = _WordNumbers({_END: 0}), 0
                    places.clear()
        yield from counted()

    texts = documents.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).cast("binary"))
    # A triple goes where its first two words go, so one shuffle serves both: there each row counts for its pair as well.
    counted = map_in_arrow(texts, count, "key string, third string, n long").repartition("key")
    both = F.when(F.col("third") == "", F.array(F.lit(""))).otherwise(F.array(F.lit(""), "third"))
    counts = counted.select("key", F.explode(both).alias("third"), "n").groupBy("key", "third").agg(F.sum("n").alias("n"))
    first = F.substring_index("key", _KEY_END, 1)
    lang = F.expr("substring(key, length(first) + 2)")
    phrase = F.when(F.col("third") == "", F.col("first")).otherwise(F.concat_ws(" ", "first", "third"))
    return (counts.withColumn("first", first).filter((F.col("n") >= least) | (F.col("first") == ""))
            .select(lang.alias("lang"), phrase.alias("phrase"), "n"))


def _with_neighbours(phrases: DataFrame, side: str) -> DataFrame:
    """Add what phrases tell of one another when sorted by their first words, or by their last ones where ``side`` is "right".

    ``<side>_1`` and ``<side>_2`` count the word and the two words at that side, and ``<side>_more`` is the count of the
    commonest triple that has a pair there. Phrases of a very common word are dealt into parts by the word next to it; each
    part has the word's own row.
    """
    near, middle, far = order = [f"{side}{k}" for k in range(3)]
    words = F.col("words") if side == "left" else F.reverse("words")
    told = phrases.withColumns({name: F.coalesce(F.get(words, F.lit(k)), F.lit("")) for k, name in enumerate(order)})
    large = (told.groupBy("lang", near).agg(F.ceil(F.count(F.lit(1)) / PART_SIZE).alias("parts")).filter("parts > 1"))
    is_word, is_pair = F.col(middle) == "", (F.col(middle) != "") & (F.col(far) == "")
    told = told.join(large, ["lang", near], "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", F.explode(
        F.when(is_word, F.expr("sequence(0, parts - 1)")).otherwise(F.array(F.pmod(F.xxhash64(middle), F.col("parts"))))))
    stream = Window.partitionBy("lang", near, "part").orderBy(middle, far).rowsBetween(Window.unboundedPreceding, 0)
    triples = Window.partitionBy("lang", near, "part", middle)
    return (told.withColumns({f"{side}_1": F.last(F.when(is_word, F.col("n")), ignorenulls=True).over(stream),
                              f"{side}_2": F.last(F.when(is_pair, F.col("n")), ignorenulls=True).over(stream)})
            .withColumn(f"{side}_more", F.max(F.when(F.col(far) != "", F.col("n"))).over(triples))
            .filter(~is_word | (F.col("part") == 0)).drop("parts", "part", *order))


def collocations(documents: DataFrame, top: int = 2000, least: int = 10, most_inside: float = 0.5, lang_column: str = "lang",
                 text_column: str = "text") -> DataFrame:
    """The ``top`` phrases of each language by score, then count, then name, of those met ``least`` times or more.

    A pair is left out if ``most_inside`` of its places or more lie in one triple. ``a, l, r`` count the phrase and the two
    parts of its lowest-scoring cut, the first of equal ones; ``n`` counts all words of the language.
    """
    counts = cut_lineage(phrase_counts(documents, least, lang_column, text_column))
    all_words = counts.filter("phrase = ''").groupBy("lang").agg(F.sum("n").alias("n_words"))
    phrases = counts.filter("phrase <> ''").withColumn("words", F.split("phrase", " "))
    phrases = _with_neighbours(_with_neighbours(phrases, "left"), "right").filter(F.size("words") > 1)
    inside = F.when(F.size("words") == 2, F.coalesce(F.greatest("left_more", "right_more"), F.lit(0))).otherwise(0)

    def cut(left: str, right: str):
        score = F.expr(f"(1000000 * cast(n as decimal(19)) * cast(n as decimal(19))) div (cast({left} as decimal(19)) * cast({right} as decimal(19)))")
        return F.struct(score.alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))

    best = F.when(F.size("words") == 2, cut("left_1", "right_1")).when(
        cut("left_2", "right_1")["score"] < cut("left_1", "right_2")["score"], cut("left_2", "right_1")).otherwise(cut("left_1", "right_2"))
    scored = phrases.filter(inside < most_inside * F.col("n")).select("lang", "phrase", F.col("n").alias("a"), best.alias("cut")).select(
        "lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(all_words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                                 F.col("n_words").alias("n"), "score")
