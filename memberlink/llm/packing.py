"""Packing documents into fixed-length training sequences by length patterns.

A pattern is a few piece lengths that fill a sequence exactly. How often each
pattern repeats is fitted to the histogram of piece lengths by non-negative least
squares; the counts are rounded to what the histogram holds, and the pieces left
over are packed best fit first, longest first. Full pieces are sequences as they are. All of that works on at most one
number per length, whatever the corpus holds. Pieces then take their places by
their rank among those of equal length.

Only documents over the sequence length are cut: into full pieces, behind a first
one that takes the rest. A null text is empty and has the end id alone. Rows that
share an id are packed as separate documents.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlink.llm.tables import map_in_arrow
from memberlink.llm.tokens import text_encoder
from memberlink.session import cut_lineage

#: Groups in which the pieces of one length are ranked, so that a common length is no single task's work.
RANK_GROUPS = 128
#: Three-length patterns to enumerate at most; longer sequences take their shortest lengths in wider steps.
MOST_PATTERNS = 100_000


def _exact_patterns(capacity: int) -> np.ndarray:
    """Pairs and triples of lengths that sum to ``capacity``, a row each; 0 fills up the pairs."""
    pairs = np.arange(1, capacity // 2 + 1)
    step = max(1, round(capacity * capacity / 12 / MOST_PATTERNS))
    triples = [(a, b, capacity - a - b) for a in range(1, capacity // 3 + 1, step) for b in range(a, (capacity - a) // 2 + 1)]
    return np.concatenate([np.stack([pairs, capacity - pairs, 0 * pairs], axis=1),
                           np.array(triples, np.int64).reshape(-1, 3)])


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative repeats of the patterns that come closest to the histogram, by multiplicative updates."""
    used = (patterns > 0).astype(float)

    def gathered(by_length: np.ndarray) -> np.ndarray:
        return (by_length[patterns] * used).sum(axis=1)

    def spent(repeats: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (repeats[:, None] * used).ravel(), len(histogram))

    wanted = gathered(histogram.astype(float))
    repeats = wanted / wanted.sum() * histogram.sum() / 2.5 if wanted.any() else wanted
    for _ in range(rounds):
        repeats = repeats * wanted / np.maximum(gathered(spent(repeats)), 1e-12)
    return repeats


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths with their repeats, which use every piece of ``histogram`` once.

    ``histogram[n]`` counts the pieces of length ``n``; its last length is the
    capacity of a sequence.
    """
    capacity, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    patterns = _exact_patterns(capacity)
    repeats = np.rint(fit_repeats(patterns, left)).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
        lengths = Counter(n for n in patterns[k].tolist() if n)
        count = min(int(repeats[k]), *(int(left[n]) // times for n, times in lengths.items()))
        if count:
            plan.append((tuple(lengths.elements()), count))
            for n, times in lengths.items():
                left[n] -= count * times

    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by the room they have left
    for length in range(capacity - 1, 0, -1):
        count = int(left[length])
        while count:
            room = min((r for r, bins in open_bins.items() if r >= length and bins), default=None)
            if room is None:
                bin_lengths, bins, room = (), count, capacity
            else:
                bin_lengths, bins = open_bins[room].pop()
            used = min(count, bins)
            if bins > used:
                open_bins[room].append((bin_lengths, bins - used))
            open_bins[room - length].append(((*bin_lengths, length), used))
            count -= used
    return plan + [bins for same_room in open_bins.values() for bins in same_room]


class _Places:
    """The sequence and offset for the piece of a length and rank."""

    def __init__(self, plan: list[tuple[tuple[int, ...], int]], capacity: int):
        slots: list[list[tuple[int, int, int]]] = [[] for _ in range(capacity + 1)]
        taken, sequence = [0] * (capacity + 1), 0
        for lengths, count in plan:
            offset = 0
            for length in lengths:
                slots[length].append((taken[length], sequence, offset))
                taken[length] += count
                offset += length
            sequence += count
        self._slots = [np.array(s, np.int64).reshape(-1, 3) for s in slots]

    def of(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequences, offsets = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
        for length in np.unique(lengths):
            rows = lengths == length
            slots = self._slots[length]
            slot = slots[np.searchsorted(slots[:, 0], ranks[rows], side="right") - 1]
            sequences[rows], offsets[rows] = slot[:, 1] + ranks[rows] - slot[:, 0], slot[:, 2]
        return sequences, offsets


def cut_into_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool = False,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token pieces of whole texts: ``id, piece, start, length, ids_crc32``, and ``ids`` as little-endian bytes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or min(total, capacity), total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    part = ids[4 * a:4 * b]
                    rows.append((row, piece, a, b - a, zlib.crc32(part), part if keep_ids else None))
            row, piece, start, length, digest, part = zip(*rows, strict=True) if rows else [()] * 6
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                       *(pa.array(x, pa.int64()) for x in (start, length, digest))]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(part, pa.binary())] * keep_ids, names=names)

    names = [id_column, "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    source = documents.select(id_column, text_column)
    schema = f"`{id_column}` {source.schema[id_column].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return map_in_arrow(source, cut, schema + ", ids binary" * keep_ids)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024, keep_ids: bool = False,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each piece with the ``sequence_id`` and ``offset`` it was packed at; sequences have no gaps."""
    pieces = cut_lineage(cut_into_pieces(documents, tokenizer, end_id, capacity, keep_ids, id_column, text_column)
                         .withColumn("rank_group", F.pmod(F.xxhash64(id_column, "piece"), F.lit(RANK_GROUPS)).cast("int")))
    counts = np.zeros((capacity + 1, RANK_GROUPS), np.int64)  # all that reaches the driver
    is_full = F.col("length") == capacity
    partial = pieces.filter(~is_full)
    for length, group, count in partial.groupBy("length", "rank_group").count().collect():
        counts[length, group] = count
    places = _Places(plan_sequences(counts.sum(axis=1)), capacity)
    first_ranks = np.cumsum(counts, axis=1) - counts

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, group, rank = (batch.column(c).to_numpy() for c in ("length", "rank_group", "rank"))
            sequence, offset = places.of(length, first_ranks[length, group] + rank - 1)
            kept = batch.drop_columns(["rank_group", "rank"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)],
                                             names=[*kept.schema.names, "sequence_id", "offset"])

    order = Window.partitionBy("length", "rank_group").orderBy(id_column, "piece", "ids_crc32")
    ranked = partial.withColumn("rank", F.row_number().over(order))
    schema = T.StructType([*pieces.drop("rank_group").schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    # A full piece is a sequence of its own, named by a negative number, and needs no rank.
    full = pieces.withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}).filter(is_full)
    return map_in_arrow(ranked, place, schema).unionByName(full.drop("rank_group"))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from pieces that kept their ids: ``sequence_id, ids, n_tokens``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # a sequence holds no more than its capacity
    return (placed.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
            .select("sequence_id", F.expr("aggregate(parts, cast('' as binary), (all, p) -> concat(all, p.ids))").alias("ids"),
                    "n_tokens"))
