"""Connected groups of members linked by merge decisions.

Each member is first labelled with the smallest among itself and its neighbours.
That settles every group whose members are all next to its smallest one, as most
are. Only labels that still meet, linked through their members, go on: each
repeatedly takes the smallest among its own and its neighbours', then jumps to
the label of that.
Every round is a few shuffles keyed by member; the driver only reads one
count per round to detect convergence, and each round's labels are
checkpointed so lineage stays one round deep. Jumping makes the number of
rounds grow with the logarithm of a chain's length rather than the length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlink.session import cut_lineage


def _member(tenant: str, member: str) -> F.Column:
    # Structs compare field by field: tenant id in byte order, then surrogate key.
    return F.struct(F.col(tenant).alias("tenant_id"), F.col(member).alias("member_sk"))


def group_labels(links: DataFrame, max_rounds: int | None = None,
                 materialize: Callable[[DataFrame], DataFrame] = cut_lineage) -> DataFrame:
    """``node, label``: each linked member and its group's smallest member.

    ``links`` has ``p1_tenant_id, p1_member_sk, p2_tenant_id, p2_member_sk``;
    orientation and repeated links do not matter.
    """
    a = _member("p1_tenant_id", "p1_member_sk")
    b = _member("p2_tenant_id", "p2_member_sk")
    # Written first, so that whatever the links are derived from is evaluated once.
    links = materialize(links.select(a.alias("a"), b.alias("b")).distinct())
    nearest = materialize(links.select(F.explode(F.array("a", "b")).alias("node"), F.least("a", "b").alias("label"))
                          .groupBy("node").agg(F.min("label").alias("label")))
    meeting = links.join(nearest.toDF("a", "u"), "a").join(nearest.toDF("b", "v"), "b").filter(F.col("u") != F.col("v"))
    edges = materialize(meeting.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e"))
                        .select("e.*").distinct())
    labels = materialize(edges.select(F.col("u").alias("node"), F.col("u").alias("label")).distinct())
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        offered = (edges.join(labels.withColumnRenamed("node", "u"), "u")
                   .select(F.col("v").alias("node"), "label"))
        smallest = (labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label")))
        targets = smallest.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        jumped = (smallest.join(targets, "label", "left")
                  .select("node", F.least(F.col("label"), F.coalesce(F.col("jump"), F.col("label"))).alias("label")))
        jumped = materialize(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError(f"groups did not settle within {max_rounds} rounds")
    return (nearest.join(labels.toDF("label", "smallest"), "label", "left")
            .select("node", F.coalesce("smallest", "label").alias("label")))


def connected_groups(links: DataFrame, max_rounds: int | None = None,
                     materialize: Callable[[DataFrame], DataFrame] = cut_lineage) -> DataFrame:
    """Label each linked member with its group's smallest member and the group size; see :func:`group_labels`."""
    labels = materialize(group_labels(links, max_rounds, materialize))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node.tenant_id").alias("tenant_id"), F.col("node.member_sk").alias("member_sk"),
                    F.col("label.tenant_id").alias("group_tenant_id"),
                    F.col("label.member_sk").alias("group_member_sk"), "group_size"))
