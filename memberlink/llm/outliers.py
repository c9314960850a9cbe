"""Quality rules: fixed limits, then robust multivariate outliers among a source's texts.

Every text gets a vector of four transformed statistics: length of words, punctuation
per word, share of repeated words and share of repeated lines. For each language and
source, the centre and covariance come from the half of the texts or more whose
covariance has the smallest determinant, found by concentration steps from two
starts. A text too far from its group's centre in Mahalanobis distance is rejected.

Texts that fail a fixed limit are rejected and left out of the estimates. Groups
with few texts are judged with their language's others of that kind, and those with
all such others; a null language or source is a group like any other. A null or
empty text has no words and fails. All work is SQL on columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlink.llm.tables import once, words_of
from memberlink.session import cut_lineage

#: Fewer texts than this do not make a group of their own.
LEAST_GROUP = 200
#: Share of a group's texts that the estimates rest on.
CORE_SHARE = 0.75
#: Concentration steps; the determinant hardly falls after a few.
STEPS = 4
#: Share of normally distributed texts that lie within the limit.
NORMAL_SHARE = 1 - 1e-6
#: Standard deviations to assume at least: word length (log), then the three shares (roots).
LEAST_SPREAD = (0.03, 0.05, 0.15, 0.15)

_DIMENSIONS = range(len(LEAST_SPREAD))
_PAIRS = [(i, j) for i in _DIMENSIONS for j in range(i + 1)]


def _repeated_words(words: Column) -> Column:
    """Words in windows of three that the text holds twice or more, each word counted once."""
    def covered(windows: Column) -> Column:
        places = F.array_sort(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
        repeated = once(places, lambda p: F.filter(p, lambda w, k: (
            F.coalesce(F.get(p, k - 1)["window"] == w["window"], F.lit(False))
            | F.coalesce(F.get(p, k + 1)["window"] == w["window"], F.lit(False)))))
        starts = F.array_sort(F.transform(repeated, lambda w: w["at"]))
        return once(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, k: F.least(F.lit(3), at - F.coalesce(F.get(s, k - 1), F.lit(-3)))),
            F.lit(0), lambda total, new: total + new))

    # Windows are compared by 64-bit hashes.
    windows = F.when(F.size(words) < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
    return once(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text, a null one being empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    by_words = once(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words")))
    by_lines = once(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))

    def length_without(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")).cast("long")

    return F.struct(by_words.alias("w"), by_lines.alias("l"), length_without(r"[ \t-\r]+").alias("word_chars"),
                    length_without(r"[^#*$%&|<>]+").alias("n_symbols"), length_without(r"[^!-/:-@\[-`{-~]+").alias("n_marks"))


def _chi_square_share(limit: float) -> tuple[float, float]:
    """Shares of chi-square with 4 and 6 degrees of freedom below ``limit``."""
    half = limit / 2
    return 1 - math.exp(-half) * (1 + half), 1 - math.exp(-half) * (1 + half + half * half / 2)


def _chi_square_limit(share: float) -> float:
    low, high = 0.0, 200.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square_share(middle)[0] < share else (low, middle)
    return low


def _with_triangle(estimates: DataFrame) -> DataFrame:
    """Replace covariances ``c_ij`` by the lower triangle ``t_ij`` of their Cholesky factor."""
    for i, j in _PAIRS:
        rest = F.col(f"c_{i}{j}") - sum((F.col(f"t_{i}{k}") * F.col(f"t_{j}{k}") for k in range(j)), F.lit(0.0))
        least = F.lit(LEAST_SPREAD[i] ** 2 / 4)
        estimates = estimates.withColumn(f"t_{i}{j}", F.sqrt(F.greatest(rest, least)) if i == j else rest / F.col(f"t_{j}{j}"))
    return estimates.drop(*(f"c_{i}{j}" for i, j in _PAIRS))


def _distance() -> Column:
    """The squared Mahalanobis distance of ``x_i`` from centre ``m_i`` under triangle ``t_ij``."""
    scaled: list[Column] = []
    for i in _DIMENSIONS:
        rest = F.col(f"x_{i}") - F.col(f"m_{i}") - sum((F.col(f"t_{i}{k}") * z for k, z in enumerate(scaled)), F.lit(0.0))
        scaled.append(rest / F.col(f"t_{i}{i}"))
    return sum((z * z for z in scaled), F.lit(0.0))


def _moments(rows: DataFrame, keys: list[str], scale: float) -> DataFrame:
    """Centre and scaled covariance per key, no spread being less than the least, so that no determinant vanishes."""
    def covariance(i: int, j: int) -> Column:
        found = F.covar_pop(f"x_{i}", f"x_{j}") * scale
        return F.greatest(found, F.lit(LEAST_SPREAD[i] ** 2)) if i == j else found

    return _with_triangle(rows.groupBy(*keys).agg(
        *(F.avg(f"x_{i}").alias(f"m_{i}") for i in _DIMENSIONS),
        *(covariance(i, j).alias(f"c_{i}{j}") for i, j in _PAIRS)))


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant ``m_i`` and ``t_ij`` for each ``team`` of vectors ``x_i``."""
    core_limit = _chi_square_limit(CORE_SHARE)
    scale = CORE_SHARE / _chi_square_share(core_limit)[1]  # a normal core is narrower than the whole by this
    medians = vectors.groupBy("team").agg(*(F.percentile_approx(f"x_{i}", 0.5, 1000).alias(f"m_{i}") for i in _DIMENSIONS))
    from_medians = medians.select("team", F.lit("medians").alias("start"), *(f"m_{i}" for i in _DIMENSIONS), *(
        F.lit(LEAST_SPREAD[i] if i == j else 0.0).alias(f"t_{i}{j}") for i, j in _PAIRS))
    from_all = _moments(vectors, ["team"], 1.0).withColumn("start", F.lit("all"))
    estimates = cut_lineage(from_medians.unionByName(from_all))
    for _ in range(STEPS):
        placed = vectors.join(estimates, "team").withColumn("distance", _distance())
        limits = placed.groupBy("team", "start").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        core = placed.join(limits, ["team", "start"]).filter("distance <= limit")
        estimates = cut_lineage(_moments(core, ["team", "start"], scale))
    determinant = F.struct(sum((F.log(f"t_{i}{i}") for i in _DIMENSIONS), F.lit(0.0)), "start")
    best = estimates.groupBy("team").agg(F.min_by(F.struct(*estimates.drop("team", "start").columns), determinant).alias("best"))
    return cut_lineage(best.select("team", "best.*"))


def quality_verdicts(documents: DataFrame, carried: Column, text_column: str = "text", lang_column: str = "lang",
                     source_column: str = "source") -> DataFrame:
    """``carried`` of each row as ``document``, its counts, ``base_failed``, ``distance`` and ``kept``."""
    counted = documents.select(carried.alias("document"), F.col(lang_column).alias("lang"), F.col(source_column).alias("source"),
                               text_statistics(F.col(text_column)).alias("s"))
    n = F.col("n_words")
    counts = (counted.select("document", "lang", "source", "s.w.*", "s.l.*", "s.word_chars", "s.n_symbols", "s.n_marks")
              .withColumn("base_failed", (n < 50) | (100 * F.col("n_repeat_words") > 50 * n)))
    some = F.greatest(n, F.lit(1))
    counts = cut_lineage(counts.withColumns({
        "x_0": F.log((F.col("word_chars") + 1) / some), "x_1": F.sqrt(F.col("n_marks") / some),
        "x_2": F.sqrt(F.col("n_repeat_words") / some), "x_3": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)))}))

    groups = counts.filter("not base_failed").groupBy("lang", "source").count()
    alone = F.col("count") >= LEAST_GROUP
    in_lang = F.sum(F.when(~alone, F.col("count"))).over(Window.partitionBy("lang"))
    team = (F.when(alone, F.xxhash64(F.lit("source"), "lang", F.coalesce("source", F.lit("")), F.col("source").isNull()))
            .when(in_lang >= LEAST_GROUP, F.xxhash64(F.lit("language"), "lang")).otherwise(0))
    teams = cut_lineage(groups.select("lang", "source", team.alias("team")))
    teamed = counts.alias("c").join(teams.alias("g"), F.expr("c.lang <=> g.lang and c.source <=> g.source"), "left").select("c.*", "team")
    vectors = teamed.filter("not base_failed").select("team", *(f"x_{i}" for i in _DIMENSIONS))
    placed = teamed.join(robust_estimates(vectors), "team", "left").withColumn("distance", _distance())
    kept = ~F.col("base_failed") & (F.col("distance") <= _chi_square_limit(NORMAL_SHARE))
    return placed.select("document", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         F.sqrt("distance").alias("distance"), F.coalesce(kept, F.lit(False)).alias("kept"))
