"""Match probabilities of queued pairs, learned from the queue itself without labels.

Every field of a pair agrees, disagrees or is unknown. A pair is a match with some probability; a known field agrees with
one probability among matches and another among the rest, independently of the other fields. Expectation-maximisation finds
these numbers. It needs only how often each pattern of agreement occurs, at most 3 to the power of the number of fields,
so Spark counts the patterns of all pairs and the few counts are fitted in one process.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlink.schemas import PAIR

FIELDS = ("last_code", "first_code", "dob", "gender", "ssn", "phone", "email", "zip")
AGREES, DIFFERS, UNKNOWN = "1", "0", "-"


def agreement_pattern(fields: tuple[str, ...] = FIELDS) -> Column:
    """One character per field: whether both sides agree as stored, or one is missing or blank."""
    def compared(field: str) -> Column:
        one, two = F.col(f"p1_{field}"), F.col(f"p2_{field}")
        known = one.cast("string").rlike(r"(?U)\S") & two.cast("string").rlike(r"(?U)\S")
        return F.when(known, F.when(one == two, AGREES).otherwise(DIFFERS)).otherwise(UNKNOWN)

    return F.concat(*(compared(field) for field in fields))


def fit_matches(patterns: list[str], counts: list[int], tolerance: float = 1e-10, most_steps: int = 100_000) -> np.ndarray:
    """The match probability of each agreement pattern under the parameters that expectation-maximisation converges to.

    It starts from half of all pairs being matches, whose fields agree with 0.9, against 0.1 among the rest.
    """
    seen, n = np.array([list(pattern) for pattern in patterns]), np.array(counts, float)
    agrees, differs = (seen == AGREES).astype(float), (seen == DIFFERS).astype(float)
    share, among = 0.5, np.array([[0.9], [0.1]]) * np.ones(seen.shape[1])

    def responsibility() -> np.ndarray:
        match, other = (np.prod(np.where(agrees == 1, p, np.where(differs == 1, 1 - p, 1)), axis=1) for p in among)
        return share * match / (share * match + (1 - share) * other)

    for _ in range(most_steps):
        match = responsibility()
        weights = np.stack([n * match, n * (1 - match)])
        known = weights @ (agrees + differs)
        # A field without evidence keeps its value.
        updated = np.divide(weights @ agrees, known, out=among.copy(), where=known > 0)
        moved = max(abs(weights[0].sum() / n.sum() - share), np.abs(updated - among).max())
        share, among = weights[0].sum() / n.sum(), updated
        if moved < tolerance:
            break
    return responsibility()


def score_pairs(pairs: DataFrame) -> DataFrame:
    """``link_id, match_id, match_probability`` of every pair, rounded to two decimals."""
    patterns = pairs.select(*PAIR, agreement_pattern().alias("pattern"))
    counts = patterns.groupBy("pattern").count().orderBy("pattern").collect()
    fitted = fit_matches([row.pattern for row in counts], [row["count"] for row in counts]) if counts else []
    scores = pairs.sparkSession.createDataFrame(
        [(row.pattern, round(float(p), 2)) for row, p in zip(counts, fitted, strict=True)], "pattern string, match_probability double")
    # At most 6,561 rows, whatever the number of pairs.
    return patterns.join(F.broadcast(scores), "pattern").select(*PAIR, "match_probability")
