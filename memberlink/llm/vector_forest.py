"""Near-duplicate vectors by a forest of random projection trees.

Every tree splits all vectors at the middle of a random direction, again and again;
vectors close to the middle go to both sides. How close follows from how far apart linked
vectors can be. Where so many are close that a split would hardly part them, as in a dense
cluster, all pairs of the node are compared instead, so its cost grows with the square of
its size. Otherwise vectors are compared within the leaves, and those similar enough are
linked. What one tree parts, others keep together.
The first splits are fitted on a bounded sample, and every vector goes through all of them in one pass. Nodes that are still
too large for a task are split by Spark, a level at a time; once a node fits into a task, the task finishes its branch.

Links join vectors into components. All links of a vector lie inside its component,
so they are counted there exactly, in blocks, and need not be listed pair by pair.

Equal vectors are compared once. A vector that is null, empty, zero, or holds a null or
non-finite number is linked with nothing; nor are vectors of different lengths. Rows
with a null id are linked but name no component; rows that share an id are separate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlink.llm.tables import in_pairs_of_parts, map_in_arrow, ship_package, smallest_reachable
from memberlink.session import cut_lineage

#: Vectors that one task takes on, and those compared with each other in a leaf.
TASK_SIZE, LEAF_SIZE = 16_384, 1_024
#: Numbers in the sample of vectors on which the first splits are fitted, and vectors of it that a split needs at least.
SAMPLE_NUMBERS, LEAST_SAMPLED = 2_000_000, 100
#: Share of a node's vectors on either side of the middle that may go to both sides; with more, all pairs are compared.
MOST_SPILL = 0.125
#: Vectors in a block of a component when links are counted.
BLOCK_SIZE = 2_048


def _unit_rows(vectors: pa.ChunkedArray) -> np.ndarray:
    rows = vectors.combine_chunks()
    rows = rows.flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares within range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spanning_links(members: np.ndarray, rows: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links that join the members as all similar pairs would."""
    waiting, links = np.ones(len(rows), bool), []
    similar = rows @ rows.T >= threshold
    np.fill_diagonal(similar, False)
    for first in np.flatnonzero(similar.any(axis=1)):
        reached = [first] if waiting[first] else []
        waiting[first] = False
        while reached:
            at = reached.pop()
            found = np.flatnonzero(similar[at] & waiting)
            waiting[found] = False
            reached.extend(found)
            links.extend((members[at], members[other]) for other in found)
    return links


def _spill_height(threshold: float) -> float:
    """Half the height by which vectors just similar enough typically differ along a random direction."""
    return max(2 - 2 * threshold, 0.0) ** 0.5 / 2


def all_links(members: np.ndarray, rows: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links of any number of members that join them as all similar pairs would, found block by block."""
    blocks, rough, links = np.array_split(np.arange(len(members)), -(-len(members) // LEAF_SIZE)), rows.astype(np.float32), []
    for k, block in enumerate(blocks):
        links += _spanning_links(members[block], rows[block], threshold)
        for other in blocks[:k]:
            # Single precision is surely off by less than this; what it lets through is compared again.
            near = rough[block] @ rough[other].T >= threshold - 1e-4
            if np.count_nonzero(near) > len(block):
                both = np.concatenate([block, other])
                links += _spanning_links(members[both], rows[both], threshold)
            elif near.any():
                a, b = (part[at] for part, at in zip((block, other), np.nonzero(near), strict=True))
                similar = np.einsum("ij,ij->i", rows[a], rows[b]) >= threshold
                links += zip(members[a[similar]], members[b[similar]], strict=True)
    return links


def tree_links(rows: np.ndarray, threshold: float, random: np.random.Generator) -> list[tuple[int, int]]:
    """Links of row numbers found in the leaves of one random tree over unit vectors."""
    links, nodes, spill = [], [np.arange(len(rows))], _spill_height(threshold)
    while nodes:
        members = nodes.pop()
        if len(members) <= LEAF_SIZE:
            links += _spanning_links(members, rows[members], threshold)
            continue
        heights = rows[members] @ random.standard_normal(rows.shape[1])
        above = heights - np.median(heights)
        sides = [members[above <= spill], members[above >= -spill]]
        if max(map(len, sides)) > (0.5 + MOST_SPILL) * len(members):
            links += all_links(members, rows[members], threshold)
        else:
            nodes += sides
    return links


def fit_splits(sample: np.ndarray, n_vectors: int, threshold: float, random: np.random.Generator) -> list[tuple | None]:
    """The first splits of a tree as ``direction, middle, number of the lower node``, the upper one being next; leaves are None.

    Nodes are split until about half of ``TASK_SIZE`` vectors are expected in them, or too few of the sample are.
    """
    splits, nodes, spill, k = [None], [np.arange(len(sample))], _spill_height(threshold), 0
    while k < len(nodes):
        members = nodes[k]
        if len(members) * n_vectors > TASK_SIZE // 2 * len(sample) and len(members) >= LEAST_SAMPLED:
            direction = random.standard_normal(sample.shape[1])
            heights = sample[members] @ direction
            middle = np.median(heights)
            sides = [members[heights - middle <= spill], members[heights - middle >= -spill]]
            if max(map(len, sides)) <= (0.5 + MOST_SPILL) * len(members):
                splits[k] = direction, middle, len(nodes)
                nodes += sides
                splits += [None, None]
        k += 1
    return splits


def _leaves(rows: np.ndarray, splits: list[tuple | None], spill: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and the leaves that they go to."""
    waiting, found = [(0, np.arange(len(rows)))], []
    while waiting:
        node, members = waiting.pop()
        if splits[node] is None:
            found.append((members, np.full(len(members), node)))
        else:
            direction, middle, lower = splits[node]
            above = rows[members] @ direction - middle
            waiting += [(lower, members[above <= spill]), (lower + 1, members[above >= -spill])]
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _first_nodes(points: DataFrame, trees: int, threshold: float) -> DataFrame:
    """Rows of ``point, vector, tree, node``: where each vector comes to by the first splits of every tree.

    Splits are fitted for the length that most sampled vectors have; those of another length share one node each.
    """
    n_vectors, length = points.agg(F.count(F.lit(1)), F.mode(F.size("vector"))).first()
    splits = [[None]] * trees
    if n_vectors > TASK_SIZE:
        share = SAMPLE_NUMBERS / length / n_vectors
        sampled = points.filter((F.size("vector") == length) & (F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < int(share * (1 << 30))))
        sample = _unit_rows(sampled.select("vector").toArrow().column(0))
        splits = [fit_splits(sample, n_vectors, threshold, np.random.default_rng(tree)) for tree in range(trees)]
    spill = _spill_height(threshold)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("vector")).to_numpy()
            usual = np.flatnonzero(lengths == length)
            others = np.flatnonzero(lengths != length)
            units = _unit_rows(pa.chunked_array([batch.column("vector").take(pa.array(usual))])) if len(usual) else np.empty((0, length))
            for tree in range(trees):
                at, leaf = _leaves(units, splits[tree], spill)
                rows = np.concatenate([usual[at], others])
                node = np.concatenate([-1 - leaf, lengths[others]]).astype(np.int64)
                moved = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*moved.columns, pa.array(np.full(len(rows), tree, np.int32)), pa.array(node)],
                                                 names=["point", "vector", "tree", "node"])

    rows = points.select("point", "vector")
    return map_in_arrow(rows, route, T.StructType([*rows.schema, T.StructField("tree", T.IntegerType()), T.StructField("node", T.LongType())]))


def _split_large_nodes(points: DataFrame, trees: int, threshold: float) -> DataFrame:
    """Rows of ``tree, node`` with some ``TASK_SIZE`` vectors each at most, split at medians along random signs.

    Nodes too dense to split are dealt so that any two of their vectors meet in a node marked ``whole``.
    """
    nodes = _first_nodes(points, trees, threshold).withColumn("whole", F.lit(False))
    signed = F.transform("vector", lambda x, i: F.when(F.xxhash64("tree", "node", i) < 0, -x).otherwise(x))
    spill = _spill_height(threshold)
    while True:
        large = (nodes.filter("not whole").groupBy("tree", "node").count()
                 .filter(F.col("count") > TASK_SIZE).select("tree", "node", F.lit(False).alias("whole")))
        large = cut_lineage(large)
        if large.isEmpty():
            return nodes
        heights = nodes.join(large, ["tree", "node", "whole"]).withColumn(
            "height", F.aggregate(signed, F.lit(0.0), lambda total, x: total + x) / F.sqrt(
                F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))
        cuts = heights.groupBy("tree", "node").agg(
            F.percentile_approx("height", [0.5 - MOST_SPILL, 0.5, 0.5 + MOST_SPILL], 10_000).alias("cut"))
        low, middle, high = (F.get("cut", F.lit(k)) for k in range(3))
        placed = heights.join(cuts.select("tree", "node", middle.alias("middle"), (
            F.least(middle - low, high - middle) <= spill).alias("dense")), ["tree", "node"])
        above = F.col("height") - F.col("middle")
        sides = F.array_compact(F.array(F.when(above <= spill, 0), F.when(above >= -spill, 1)))
        split = (placed.filter("not dense").select("point", "vector", "tree", "node", F.explode(sides).alias("side"))
                 .select("point", "vector", "tree", F.xxhash64("node", "side").alias("node"), F.lit(False).alias("whole")))
        dense = placed.filter("dense").select("point", "vector", "tree", "node", F.struct("tree", "node").alias("key"))
        dealt = in_pairs_of_parts(dense, "key", "point", TASK_SIZE // 2).select(
            "point", "vector", "tree", F.xxhash64("node", "first", "second").alias("node"), F.lit(True).alias("whole"))
        rest = nodes.join(large, ["tree", "node", "whole"], "left_anti").select(*split.columns)
        nodes = cut_lineage(rest.unionByName(split).unionByName(dealt))


def similar_vectors(vectors: DataFrame, threshold: float = 0.95, trees: int = 8, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """Each row's ``n_links`` to other vectors at ``threshold`` cosine or more, and its ``component_id``.

    The component is named by the smallest id that links lead to, the row's own included.
    """
    ship_package(vectors.sparkSession)
    numbers = F.col(vector_column) if vectors.schema[vector_column].dataType == T.ArrayType(T.FloatType()) else F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).alias("id"), numbers.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    is_usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    points = cut_lineage(rows.filter(is_usable).groupBy("vector").agg(
        F.min("id").alias("owner"), F.count(F.lit(1)).alias("copies")).withColumn("point", F.monotonically_increasing_id()))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        random = np.random.default_rng([abs(part.as_py()) for part in key[:2]])
        ids, units = table.column("point").to_numpy(), _unit_rows(table.column("vector"))
        found = all_links(np.arange(len(ids)), units, threshold) if key[2].as_py() else tree_links(units, threshold, random)
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    links = _split_large_nodes(points, trees, threshold).groupBy("tree", "node", "whole").applyInArrow(compare, "a long, b long")
    components = smallest_reachable(links).withColumnRenamed("node", "point")

    def count(key: tuple, table: pa.Table) -> pa.Table:
        units, copies, ids = _unit_rows(table.column("vector")), table.column("copies").to_numpy(), table.column("point").to_numpy()
        in_first = table.column("part").to_numpy() == key[1].as_py()
        similar = units @ units.T >= threshold
        np.fill_diagonal(similar, False)
        if key[1] != key[2]:  # pairs within a part are counted in its own group
            similar &= in_first[:, None] != in_first[None, :]
        return pa.table({"point": ids, "n": similar @ copies})

    dealt = in_pairs_of_parts(points.join(components, "point"), "component", "point", BLOCK_SIZE)
    counted = (dealt.groupBy("component", "first", "second").applyInArrow(count, "point long, n long")
               .groupBy("point").agg(F.sum("n").alias("n")))
    found = points.join(components, "point", "left").join(counted, "point", "left")
    found = cut_lineage(found.withColumn("component", F.coalesce("component", "point")))
    names = found.groupBy("component").agg(F.min("owner").alias("component_id"))
    named = found.join(names, "component").select(
        "vector", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = rows.withColumn("key", F.when(is_usable, F.col("vector"))).join(
        named.withColumnRenamed("vector", "key"), "key", "left")
    return linked.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
