"""The trie of conversation prefixes, and totals over its subtrees.

Conversations that start with the same turns share a path from the root, so a cache that
follows the trie computes each shared turn once. A node is a distinct sequence of
first turns; a conversation passes through one node per turn and ends at its last.

Subtree totals come from a centroid decomposition of the parent edges. The centroid of a
component halves it: neither the part above nor any branch below holds more than half of the
weight. The total of the centroid's subtree is added to every node from there up to
the component's top, the centroid is taken out, and each part is treated alike. The number of steps grows with the
logarithm of the size, however long the conversations are. Spark splits large components, a level at a time;
components that fit into a task are finished there, level by level.

``turns`` has one row per turn with a conversation, an order within it, a role and a text. A
conversation without turns has a single row whose order is null and stays at the root. Null roles
and texts are empty. Turns at the same place are taken in a fixed order, repeated rows are
turns of their own, and rows without a conversation and further columns are ignored. An empty table has no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlink.llm.tables import map_in_arrow, ship_package
from memberlink.session import cut_lineage

#: Nodes of a component that one task decomposes.
TASK_NODES = 250_000


def _running(rows: DataFrame, total: Callable[[str], Column], join: Callable[[Column, Column], Column], **values: str) -> DataFrame:
    """Add the running ``total`` of the named columns along each conversation, whose rows lie in consecutive ``part`` numbers.

    Parts are summed up on their own, so that no task takes a whole long conversation.
    """
    here = Window.partitionBy("conversation", "part").orderBy("place", "turn").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conversation").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("conversation", "part").agg(*(total(value).alias(f"whole_{name}") for name, value in values.items()))
             .select("conversation", "part", *(total(f"whole_{name}").over(before).alias(f"before_{name}") for name in values)))
    running = rows.withColumns({name: total(value).over(here) for name, value in values.items()}).join(parts, ["conversation", "part"])
    return running.withColumns({name: F.coalesce(join(F.col(name), F.col(f"before_{name}")), name) for name in values}).select(
        *rows.columns, *values)


def conversation_walks(turns: DataFrame, id_column: str, order_column: str, role_column: str, text_column: str) -> DataFrame:
    """``conversation, depth, key, length, n_chars``: the nodes that each conversation passes, the root at depth 0 included.

    The ``key`` of a node is a 128-bit hash of its turns and their places; ``n_chars`` is the length of its last text.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in (role_column, text_column))
    rows = turns.filter(F.col(id_column).isNotNull()).select(F.col(id_column).alias("conversation"), F.col(order_column).alias("place"), F.length(text).cast("long").alias("n_chars"),
                        F.struct(*(F.xxhash64(F.lit(seed), role, text) for seed in (1, 2))).alias("turn"), F.lit(1).alias("one"))
    told = cut_lineage(rows.filter("place is not null").repartitionByRange("conversation", "place", "turn")
                       .withColumn("part", F.spark_partition_id()))
    told = _running(told, F.sum, lambda a, b: a + b, depth="one")
    told = told.withColumns({f"mixed{half}": F.xxhash64("depth", f"turn.col{half}") for half in (1, 2)})
    told = _running(told, F.bit_xor, lambda a, b: a.bitwiseXOR(b), key1="mixed1", key2="mixed2")
    lengths = rows.groupBy("conversation").agg(F.count("place").alias("length"))
    roots = lengths.select("conversation", F.lit(0).cast("long").alias("depth"), F.struct(F.lit(0).cast("long").alias("key1"), F.lit(0).cast("long").alias("key2")).alias("key"),
                           "length", F.lit(0).cast("long").alias("n_chars"))
    return told.join(lengths, "conversation").select("conversation", "depth", F.struct("key1", "key2").alias("key"), "length", "n_chars").unionByName(roots)


def _settle(component: np.ndarray, node: np.ndarray, parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Subtree totals of ``values`` within each component, by centroid decomposition of all of them at once.

    Nodes are sorted so that parents come before children. ``weight`` is that of the node's subtree in its component.
    """
    n, by_node = len(node), np.argsort(node)
    at = by_node[np.minimum(np.searchsorted(node, parent, sorter=by_node), n - 1)]
    above = np.where((node[at] == parent) & (component[at] == component), at, -1)
    # Numbers in depth-first order: a subtree is a range of them, which tells what lies below what.
    size, first, free = np.ones(n, np.int64), np.zeros(n, np.int64), np.zeros(n + 1, np.int64)
    for k in range(n - 1, -1, -1):
        if above[k] >= 0:
            size[above[k]] += size[k]
    for k, up in enumerate(above.tolist()):
        first[k] = free[up]
        free[up] += size[k]
        free[k] = first[k] + 1
    depth = np.zeros(n, np.int64)
    for k, up in enumerate(above.tolist()):
        depth[k] = depth[up] + 1 if up >= 0 else 0
    part = np.unique(component, return_inverse=True)[1].astype(np.int64)
    totals, weight, open_nodes = values.copy(), weight.copy(), np.arange(n)
    while len(open_nodes):
        _, label = np.unique(part[open_nodes], return_inverse=True)
        whole = np.zeros(label.max() + 1, weight.dtype)
        np.maximum.at(whole, label, weight[open_nodes])
        heavy = 2 * weight[open_nodes] >= whole[label]
        # The heavy nodes of a component are a path down from its top; the centroid is its end.
        order = np.flatnonzero(heavy)[np.argsort(depth[open_nodes[heavy]], kind="stable")]
        centroid = np.zeros(len(whole), np.int64)
        centroid[label[order]] = open_nodes[order]
        mine = centroid[label]
        below = (first[mine] <= first[open_nodes]) & (first[open_nodes] < first[mine] + size[mine])
        upward = (first[open_nodes] < first[mine]) & (first[mine] < first[open_nodes] + size[open_nodes])
        branch_total = np.zeros((len(whole), values.shape[1]), values.dtype)
        np.add.at(branch_total, label[below], values[open_nodes[below]])
        totals[open_nodes[upward]] += branch_total[label[upward]]
        totals[centroid] += branch_total - values[centroid]
        weight[open_nodes[upward]] -= weight[mine[upward]]
        # What is below the centroid falls apart into one component for each of its children.
        heads = open_nodes[below & (above[open_nodes] == mine)]
        rank = part[heads] * n + first[heads]
        heads = heads[np.argsort(rank)]
        under = open_nodes[below & (open_nodes != mine)]
        if len(under):
            branch = heads[np.searchsorted(np.sort(rank), part[under] * n + first[under], "right") - 1]
            part[under] = n + branch
        part = np.unique(part, return_inverse=True)[1].astype(np.int64)
        open_nodes = open_nodes[open_nodes != mine]
    return totals


def _split_large(nodes: DataFrame, walks: DataFrame, values: list[str]) -> DataFrame:
    """Take out centroids until no component has more than ``TASK_NODES`` nodes.

    ``nodes`` has ``node, parent, conversation, depth, component, weight``, the ``values`` and, as ``add_<value>``, what
    parts already cut off add to their totals; ``walks`` tells the nodes above a node by its conversation.
    """
    while True:
        large = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.max("weight").alias("whole")).filter(F.col("n") > TASK_NODES)
        large = cut_lineage(large.drop("n"))
        if large.isEmpty():
            return nodes
        centre = cut_lineage(nodes.join(large, "component").filter("2 * weight >= whole").groupBy("component").agg(
            F.max(F.struct("depth", "node", "conversation", "weight")).alias("centre")))
        steps = walks.select("conversation", F.col("depth").alias("step"), F.col("node").alias("branch"), F.col("parent").alias("branch_parent"))
        inside = nodes.join(centre, "component", "left").withColumn(
            "step", F.when(F.col("depth") > F.col("centre.depth"), F.col("centre.depth") + 1))
        inside = inside.join(steps, ["conversation", "step"], "left").withColumn(
            "branch", F.when(F.col("branch_parent") == F.col("centre.node"), F.col("branch")))
        inside = cut_lineage(inside.withColumn("is_centre", F.coalesce(F.col("node") == F.col("centre.node"), F.lit(False)))
                             .drop("step", "branch_parent", "centre"))
        cut_off = inside.filter("is_centre or branch is not null").groupBy("component").agg(*(F.sum(v).alias(f"cut_{v}") for v in values))
        path = (walks.select("conversation", "depth", "node").join(
            centre.select("component", "centre.*").withColumnsRenamed({"depth": "end", "node": "centre", "weight": "cut_weight"}), "conversation")
            .filter("depth <= end").join(cut_off, "component").select("component", "node", "cut_weight", *(f"cut_{v}" for v in values)))
        joined = inside.join(path, ["component", "node"], "left")
        added = {f"add_{v}": F.col(f"add_{v}") + F.coalesce(f"cut_{v}", F.lit(0)) - F.when(F.col("is_centre"), F.col(v)).otherwise(0) for v in values}
        weight = F.when(F.col("is_centre"), 0).otherwise(F.col("weight") - F.coalesce("cut_weight", F.lit(0)))
        # The centroid has its total and is a component of its own, with a negative name; branches are named by their tops.
        component = F.when(F.col("is_centre"), -2 - F.col("node")).otherwise(F.coalesce("branch", "component"))
        nodes = cut_lineage(joined.withColumns({**added, "weight": weight, "component": component}).select(*nodes.columns))


def subtree_totals(nodes: DataFrame, walks: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and, for each of the ``values``, its total over the node and all nodes below it.

    ``nodes`` has ``node, parent, conversation, depth, weight`` and the values; ``conversation`` is any that passes the node,
    and ``weight`` any sum over its subtree to which each node adds something. ``walks`` has ``conversation, depth, node, parent``.
    """
    ship_package(nodes.sparkSession)
    started = nodes.withColumns({"component": F.lit(-1).cast("long"), **{f"add_{v}": F.lit(0).cast("long") for v in values}})
    split = _split_large(started, walks, values)

    def finish(table: pa.Table) -> pa.Table:
        table = table.sort_by("depth")
        column = {name: table.column(name).to_numpy() for name in table.column_names}
        own = np.stack([column[v] for v in values], axis=1)
        totals = _settle(column["component"], column["node"], column["parent"], column["weight"], own)
        return pa.table({"node": column["node"], **{v: totals[:, k] + column[f"add_{v}"] for k, v in enumerate(values)}})

    groups = max(1, -(-split.count() // TASK_NODES))
    schema = ", ".join(["node long", *(f"{v} long" for v in values)])
    return (split.drop("conversation").withColumn("parent", F.coalesce("parent", F.lit(-1))).groupBy(F.pmod(F.xxhash64("component"), F.lit(groups)))
            .applyInArrow(finish, schema))


def prefix_trie(turns: DataFrame, id_column: str = "conv_id", order_column: str = "turn", role_column: str = "role",
                text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends.

    Nodes have ``node, parent, depth``, their smallest conversation as ``first_conversation``, ``n_conversations, n_children``,
    the ``n_leaves`` below or at the node, and ``saved_chars``: how many characters of text need not be computed again when every
    node of the subtree is computed once for all its conversations. Ends are rows of ``node, conversation``.
    """
    walks = cut_lineage(conversation_walks(turns, id_column, order_column, role_column, text_column))
    # Weights need no walk down the tree: each conversation adds the nodes that it still passes.
    nodes = cut_lineage(walks.groupBy("depth", "key").agg(
        F.min("conversation").alias("conversation"), F.count(F.lit(1)).alias("n_conversations"), F.max("n_chars").alias("n_chars"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight")).withColumn("node", F.monotonically_increasing_id()))
    named = walks.join(nodes.select("depth", "key", "node"), ["depth", "key"]).select("conversation", "depth", "node", "length")
    named = cut_lineage(named)
    parents = named.select("conversation", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    steps = cut_lineage(named.join(parents, ["conversation", "depth"], "left").select("conversation", "depth", "node", "parent", "length"))
    linked = nodes.drop("key").join(steps.select("conversation", "depth", "parent"), ["conversation", "depth"])
    children = linked.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    linked = cut_lineage(linked.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved_chars": (F.col("n_conversations") - 1) * F.col("n_chars")}))
    values = ["n_leaves", "saved_chars"]
    totals = subtree_totals(linked.select("node", "parent", "conversation", "depth", "weight", *values), steps, values)
    trie = linked.drop(*values).join(totals, "node").select(
        "node", "parent", "depth", F.col("conversation").alias("first_conversation"), "n_conversations", "n_children", *values)
    return trie, steps.filter("depth = length").select("node", "conversation")


def end_checksums(ends: DataFrame) -> DataFrame:
    """``node, checksum``: the SHA-256 of the comma-joined conversations that end at each node, in ascending order.

    The hash is taken in sorted order as the rows stream by, so a node where very many end needs no memory for them.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed = None, None
        for batch in batches:
            nodes, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            starts, done = [0, *(np.flatnonzero(np.diff(nodes)) + 1).tolist(), len(nodes)], []
            for start, end in zip(starts, starts[1:]):
                if start == end:
                    continue
                if nodes[start] != node:
                    done += [(node, hashed.hexdigest())] if hashed else []
                    node, hashed = nodes[start], hashlib.sha256()
                else:
                    hashed.update(b",")
                hashed.update(",".join(texts[start:end]).encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.int64()), pa.array([h for _, h in done], pa.string())],
                                             names=["node", "checksum"])
        if hashed:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.int64()), pa.array([hashed.hexdigest()])], names=["node", "checksum"])

    ordered = ends.repartition("node").sortWithinPartitions("node", "conversation").select("node", F.col("conversation").cast("string"))
    return map_in_arrow(ordered, digest, "node long, checksum string")
