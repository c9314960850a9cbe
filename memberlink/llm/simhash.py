"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in few bits.

Fingerprints within the radius agree on at least two of ``radius + 2`` blocks of
bits, so each is sent to one shard per pair of blocks, named by their values. A
shard's fingerprints form a BK-tree, whose children are keyed by their distance
to the parent, and each is searched for along the edges within the radius only.
A shard over ``SHARD_SIZE`` is dealt into parts, and each pair of parts is
searched in a task of its own, so no link is missed and no task holds more.

Equal fingerprints are searched once. A null text is empty, and its fingerprint is
zero. Rows with a null id are linked like others but give their group no name;
rows that share an id are separate texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlink.llm.tables import in_pairs_of_parts, map_in_arrow, smallest_reachable
from memberlink.session import cut_lineage

#: Fingerprints that one tree holds.
SHARD_SIZE = 4096
_HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of its shingles' hashes."""
    words = (text or "").encode().lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    shingles = [b" ".join(words)]
    if len(words) > shingle_words:
        joined, lengths = shingles[0], np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(lengths)
        starts = (ends - lengths)[:len(words) - shingle_words + 1].tolist()
        shingles = [joined[a:b] for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist(), strict=True)]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(shingles), 65536):
        hashes = np.array([xxhash.xxh64_intdigest(s, _HASH_SEED) for s in shingles[at:at + 65536]], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(shingles), bitorder="little").view("<u8")[0])


class BKTree:
    """Fingerprints by distance: a child sits under the edge of its distance to the parent."""

    def __init__(self):
        self._root = None

    def add(self, code: int) -> None:
        """Insert a code that the tree does not hold yet."""
        node = self._root
        if node is None:
            self._root = (code, {})
            return
        while (distance := (node[0] ^ code).bit_count()) in node[1]:
            node = node[1][distance]
        node[1][distance] = (code, {})

    def within(self, code: int, radius: int) -> list[int]:
        """The codes at ``radius`` bits or fewer from ``code``."""
        found, open_nodes = [], [self._root] if self._root else []
        while open_nodes:
            other, children = open_nodes.pop()
            distance = (other ^ code).bit_count()
            if distance <= radius:
                found.append(other)
            for edge, child in children.items():
                if -radius <= edge - distance <= radius:
                    open_nodes.append(child)
        return found


def _joining_links(tree_codes: list[int], searched: list[int] | None, radius: int) -> list[tuple[int, int]]:
    """Links within the radius, leaving out those between codes that earlier ones already join."""
    tree, parent, links = BKTree(), {}, []

    def root(code: int) -> int:
        while (above := parent.setdefault(code, code)) != code:
            parent[code] = parent[above]
            code = above
        return code

    def link(code: int) -> None:
        for other in tree.within(code, radius):
            a, b = root(code), root(other)
            if a != b:
                parent[a] = b
                links.append((code, other))

    for code in tree_codes:
        if searched is None:
            link(code)
        tree.add(code)
    for code in searched or ():
        link(code)
    return links


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that join all distinct ``fingerprint`` values within ``radius`` bits of each other."""
    # Of two blocks more than there are differing bits, two are equal. Each pair of blocks names a shard, so that shards stay
    # small however many texts there are.
    edges = [64 * k // (radius + 2) for k in range(radius + 3)]
    blocks = [F.shiftrightunsigned("fingerprint", start).bitwiseAND((1 << end - start) - 1) for start, end in itertools.pairwise(edges)]
    values = [F.struct(F.lit(k).alias("block"), (F.shiftleft(one, 32) + two).alias("value"))
              for k, (one, two) in enumerate(itertools.combinations(blocks, 2))]
    sharded = fingerprints.select("fingerprint", F.explode(F.array(*values)).alias("shard"))
    dealt = in_pairs_of_parts(sharded, "shard", "fingerprint", SHARD_SIZE)
    group = ["shard", "first", "second"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links_of(rows: list[tuple[int, bool]], crossed: bool) -> list[tuple[int, int]]:
            if not crossed:
                return _joining_links([code for code, _ in rows], None, radius)
            return _joining_links([c for c, is_first in rows if is_first], [c for c, is_first in rows if not is_first], radius)

        key, rows = None, []
        for batch in batches:
            links = []
            block, value, first, second, part, code = (column.to_pylist() for column in batch.columns)
            for *now, p, c in zip(block, value, first, second, part, code, strict=True):
                if now != key:
                    links += links_of(rows, key[2] != key[3]) if len(rows) > 1 else []
                    key, rows = now, []
                rows.append((c & (1 << 64) - 1, p == now[2]))
            yield _link_batch(links)
        if len(rows) > 1:
            yield _link_batch(links_of(rows, key[2] != key[3]))

    grouped = (dealt.repartition(*group).sortWithinPartitions(*group)
               .select("shard.block", "shard.value", "first", "second", "part", "fingerprint"))
    return map_in_arrow(grouped, search, "a long, b long")


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    codes = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(codes[:, 0]), pa.array(codes[:, 1])], names=["a", "b"])


def near_duplicate_texts(documents: DataFrame, shingle_words: int = 3, radius: int = 3,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ``fingerprint`` (as a signed long) and ``component_id``.

    The component is named by the smallest id that links of ``radius`` bits or
    fewer lead to, the document itself included.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))],
                                             names=[id_column, "fingerprint"])

    source = documents.select(id_column, text_column)
    id_type = source.schema[id_column].dataType.simpleString()
    coded = cut_lineage(map_in_arrow(source, encode, f"`{id_column}` {id_type}, fingerprint long"))
    owners = cut_lineage(coded.groupBy("fingerprint").agg(F.min(id_column).alias("owner")))
    joined = smallest_reachable(fingerprint_links(owners, radius)).withColumnRenamed("node", "fingerprint")
    grouped = owners.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("owner").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return coded.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")
