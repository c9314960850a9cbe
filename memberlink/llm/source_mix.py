"""Mixing documents so that each source has its share of the words.

A source's share of the mix follows its weight, but no source repeats more than a
set number of times; what it can't take goes to the others by weight. Within a
source, every document takes the whole copies that are certain. The rest of the
target is drawn by Pareto order sampling: documents are ranked by random odds
divided by the odds of their inclusion, and taken in that order until the target is
met. The last place goes to the document whose size fits best.

The random numbers come from each document's id and text, so reruns agree. A null
text has no words and nothing to take. Documents without a source are one source,
the last. Rows that share an id are drawn separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlink.llm.tables import words_of
from memberlink.session import cut_lineage

#: Steps of the ranking scale for which sizes are summed before single documents are ranked.
RANK_STEPS = 1024


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_copies: float) -> DataFrame:
    """``source_no, source, source_size, target`` from each source's size; one row per source.

    Sources in the order of their names take the weights in turn. They share
    ``share`` times all words by weight, none above ``most_copies`` times its size.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(ordered) - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    # Filled in the order in which rising shares reach the sources' limits.
    filling = Window.orderBy("limit_at", F.col("source").asc_nulls_last())
    return (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most_copies)))
            .withColumn("limit_at", F.col("limit") / F.col("weight"))
            .withColumn("all", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("filled", F.sum("limit").over(filling))
            .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(filling))
            .withColumn("is_full", F.col("filled") + F.col("limit_at") * F.col("weight_left") <= F.col("all"))
            .withColumn("spread", F.col("all") - F.sum(F.when(F.col("is_full"), F.col("limit")).otherwise(0.0)).over(everything))
            .withColumn("weights", F.sum(F.when(~F.col("is_full"), F.col("weight"))).over(everything))
            .select(F.row_number().over(ordered).alias("source_no"), "source", "source_size",
                    F.when(F.col("is_full"), F.col("limit"))
                    .otherwise(F.col("spread") * F.col("weight") / F.col("weights")).alias("target")))


def _uniform(*columns: str | Column) -> Column:
    """A number strictly between 0 and 1 from the hash of the columns."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") + 0.5) / float(1 << 53)


def mix_sources(documents: DataFrame, weights: list[float], share: float = 1.5, most_copies: int = 2,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Each document's ``size``, ``source_size`` and ``target`` of its source, ``copies`` and words ``taken``.

    The odds of inclusion grow with the root of a document's size, so that long
    documents, which are few, are not left to chance as much.
    """
    docs = cut_lineage(documents.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        F.size(words_of(F.col(text_column))).cast("long").alias("size"), _uniform(id_column, text_column).alias("chance")))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.pow("size", F.lit(1.5))).alias("by_root"))
    targets = source_targets(sizes.drop("by_root"), weights, share, most_copies).alias("t").join(
        sizes.alias("s"), F.expr("t.source <=> s.source")).select("t.*", "by_root")
    certain = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = cut_lineage(targets.withColumn("certain", certain)
                          .withColumn("to_draw", F.col("target") - F.col("certain") * F.col("source_size")))

    inclusion = F.least(F.col("to_draw") * F.sqrt("size") / F.col("by_root"), F.lit(0.999))
    odds = F.col("chance") / (1 - F.col("chance")) / (inclusion / (1 - inclusion))
    ranked = (docs.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"))
              .select("id", "size", "source_no", "to_draw",
                      F.when((F.col("to_draw") > 0) & (F.col("size") > 0), odds).alias("odds"),
                      "source_size", "target", "certain")
              # odds / (1 + odds) lies between 0 and 1 and keeps the order.
              .withColumn("step", F.floor(F.col("odds") / (1 + F.col("odds")) * RANK_STEPS)))

    # Sizes are summed by step first, so only the documents of the step that meets the target are ranked singly.
    # What is known per source is written before it is joined, so Spark sees its size and need not deal documents by source.
    so_far = Window.partitionBy("source_no").orderBy("step")
    last = (ranked.filter("step is not null").groupBy("source_no", "to_draw", "step").agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(so_far) - F.col("words")).filter("before <= to_draw")
            .groupBy("source_no").agg(F.max("step").alias("last_step"), F.max("before").alias("before_last")))
    ranked = ranked.join(cut_lineage(last), "source_no", "left")
    in_order = Window.partitionBy("source_no").orderBy("odds", "id").rowsBetween(Window.unboundedPreceding, 0)
    single = (ranked.filter("step = last_step")
              .withColumn("is_drawn", F.col("before_last") + F.sum("size").over(in_order) <= F.col("to_draw")))
    others = (ranked.filter("step is null or step <> last_step")
              .withColumn("is_drawn", F.coalesce(F.col("step") < F.col("last_step"), F.lit(False))))
    drawn = cut_lineage(single.unionByName(others).drop("step", "last_step", "before_last"))

    gaps = (drawn.groupBy("source_no").agg((F.first("to_draw") - F.sum(F.when(F.col("is_drawn"), F.col("size")).otherwise(0)))
                                           .alias("gap")))
    fitting = (drawn.filter("not is_drawn and odds is not null").join(cut_lineage(gaps), "source_no").filter("size < 2 * gap")
               .groupBy("source_no").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "odds", "id")).alias("fit"))
               .select("source_no", F.col("fit.odds").alias("fit_odds"), F.col("fit.id").alias("fit_id")))
    is_fit = F.coalesce(~F.col("is_drawn") & (F.col("odds") == F.col("fit_odds")) & F.col("id").eqNullSafe(F.col("fit_id")), F.lit(False))
    copies = F.col("certain") + (F.col("is_drawn") | is_fit).cast("long")
    return (drawn.join(cut_lineage(fitting), "source_no", "left")
            .select(F.col("id").alias(id_column), "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))
