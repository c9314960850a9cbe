"""Steps of the decision cascade for pairs that neither exact pass confirmed.

Each function takes the pairs a step applies to and returns evidence rows or
pairs. :mod:`memberlink.plans.adjudicate` evaluates the fact rules once against
the active remainder and applies the step order with per-pair flags, which
gives the same result as shrinking the queue step by step while keeping the
plan shallow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlink.operators.rules import fact_rows, is_blank, match_sides
from memberlink.policy import Policy
from memberlink.schemas import EVIDENCE_COLUMNS, MEMBER, PAIR

MEDICARE_ATTR = "Multiple Medicare Active Plan Records"
COVERAGE_ATTR = "DUP COVERAGE Same Client"


def remaining_pairs(pairs: DataFrame, *decided: DataFrame) -> DataFrame:
    """Pairs not present in any ``decided`` frame, compared on the pair key only."""
    return reduce(lambda acc, d: acc.join(d.select(*PAIR).distinct(), PAIR, "left_anti"),
                  decided, pairs)


def _side_keys(members: DataFrame, side: int) -> DataFrame:
    return members.select(F.col("tenant_id").alias(f"p{side}_tenant_id"),
                          F.col("member_sk").alias(f"p{side}_member_sk"))


def with_activity(pairs: DataFrame, claim_facts: DataFrame) -> DataFrame:
    """Add ``has_activity``: whether either member has a recent claim fact."""
    active = claim_facts.select(*MEMBER).distinct()
    flagged = pairs
    for side in (1, 2):
        marks = _side_keys(active, side).withColumn(f"_act{side}", F.lit(True))
        flagged = flagged.join(marks, [f"p{side}_tenant_id", f"p{side}_member_sk"], "left")
    return (flagged.withColumn("has_activity", F.col("_act1").isNotNull() | F.col("_act2").isNotNull())
            .select(*pairs.columns, "has_activity"))


def no_activity_pairs(pairs: DataFrame, claim_facts: DataFrame) -> DataFrame:
    """Pairs in which neither member has a claim fact; a NULL-NPI line still counts."""
    active = claim_facts.select(*MEMBER).distinct()
    return (pairs.join(_side_keys(active, 1), ["p1_tenant_id", "p1_member_sk"], "left_anti")
            .join(_side_keys(active, 2), ["p2_tenant_id", "p2_member_sk"], "left_anti"))


def _keyed(facts: DataFrame, keys: tuple[str, ...], policy: Policy) -> DataFrame:
    """Drop facts with a NULL key when NULL must never match."""
    if policy.null_keys_match:
        return facts
    return facts.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))


def _npi_facts(facts: DataFrame, policy: Policy) -> DataFrame:
    facts = facts.filter(F.col("npi").isNotNull())
    if policy.blank_guard_all_values:
        facts = facts.filter(~is_blank(F.col("npi")))
    return _keyed(facts, ("last_code", "first_code", "dob"), policy)


_NAME_DOB = ("last_code", "first_code", "dob")


def alike_pairs(pairs: DataFrame, demographics: DataFrame, policy: Policy) -> DataFrame:
    """Pairs whose members share name codes and birth date in some variant, as both provider rules ask."""
    rows = fact_rows(_keyed(demographics, _NAME_DOB, policy), "alike", F.lit(""), _NAME_DOB)
    return match_sides(pairs, rows, rows).select(*PAIR)


def match_claim_provider(pairs: DataFrame, claim_facts: DataFrame, policy: Policy) -> DataFrame:
    """Same name codes, birth date and NPI, with enough recent lines on both sides."""
    facts = _npi_facts(claim_facts.filter(F.col("claim_lines") >= policy.min_claim_lines), policy)
    rows = fact_rows(facts, "claim_npi", F.col("npi"), _NAME_DOB)
    return match_sides(pairs, rows, rows)


def match_pcp(pairs: DataFrame, claim_facts: DataFrame, pcp_facts: DataFrame,
              policy: Policy) -> DataFrame:
    """Side 1's claims provider (or primary-care provider) is side 2's primary-care provider.

    ``pcp_facts`` are primary-care attributions repeated per name codes and
    birth date of their member. With ``policy.pcp_left == "pcp"`` both sides
    read primary-care facts, which makes the rule symmetric.
    """
    left_facts = pcp_facts if policy.pcp_left == "pcp" else claim_facts
    left = fact_rows(_npi_facts(left_facts, policy), "pcp_npi", F.col("npi"), _NAME_DOB)
    right = fact_rows(_npi_facts(pcp_facts, policy), "pcp_npi", F.col("npi"), _NAME_DOB)
    return match_sides(pairs, left, right)


def claims_of_pairs(pairs: DataFrame, claims: DataFrame, pcp: DataFrame, demographics: DataFrame, policy: Policy) -> DataFrame:
    """Each of the ``claims`` once for every pair and ``side`` that its member stands on.

    ``alike`` tells whether a provider in common would confirm the pair, and ``is_pcp`` whether the claim's provider is
    side 2's primary-care provider. Members without any known identity have no claims here.
    """
    sides = [pairs.select(*PAIR, F.lit(k).alias("side"), F.col(f"p{k}_tenant_id").alias("tenant_id"), F.col(f"p{k}_member_sk").alias("member_sk"))
             for k in (1, 2)]
    known = sides[0].unionByName(sides[1]).distinct().join(demographics, MEMBER, "left_semi")
    alike = alike_pairs(pairs, demographics, policy).withColumn("alike", F.lit(True))
    attributed = sides[1].join(pcp, MEMBER).select(*PAIR, "npi", F.lit(True).alias("is_pcp")).distinct()
    usable = F.col("npi").isNotNull()
    if policy.blank_guard_all_values:
        usable = usable & ~is_blank(F.col("npi"))
    return (known.join(claims, MEMBER).join(alike, PAIR, "left").join(attributed, [*PAIR, "npi"], "left")
            .select("source_id", "claim_sk", *PAIR, "side", "npi", F.coalesce(F.col("alike") & usable, F.lit(False)).alias("alike"),
                    F.coalesce("is_pcp", F.lit(False)).alias("is_pcp")))


def is_retired(policy: Policy):
    """Condition on pair columns: a side (or both sides) in a retired tenant."""
    retired = list(policy.retired_tenants)
    p1 = F.col("p1_tenant_id").isin(retired)
    p2 = F.col("p2_tenant_id").isin(retired)
    return (p1 & p2) if policy.retired_sides == "both" else (p1 | p2)


def retired_tenant_pairs(pairs: DataFrame, policy: Policy) -> DataFrame:
    """The delete list: pairs with a side in a retired tenant, tenant ids compared as text."""
    return pairs.filter(is_retired(policy))


def match_dup_medicare(pairs: DataFrame, medicare_facts: DataFrame, policy: Policy) -> DataFrame:
    """Both members hold active Medicare and share name codes; birth date is not compared."""
    if policy.medicare_cross_tenant_only:
        pairs = pairs.filter(F.col("p1_tenant_id") != F.col("p2_tenant_id"))
    facts = _keyed(medicare_facts, ("last_code", "first_code"), policy)
    rows = fact_rows(facts, "dup_medicare", F.lit(MEDICARE_ATTR),
                     ("last_code", "first_code"))
    return match_sides(pairs, rows, rows)


def match_dup_coverage(pairs: DataFrame, coverage_spans: DataFrame) -> DataFrame:
    """Same-tenant pairs whose members both hold active primary coverage."""
    members = coverage_spans.select(*MEMBER).distinct()
    both = (pairs.filter(F.col("p1_tenant_id") == F.col("p2_tenant_id"))
            .join(_side_keys(members, 1), ["p1_tenant_id", "p1_member_sk"], "left_semi")
            .join(_side_keys(members, 2), ["p2_tenant_id", "p2_member_sk"], "left_semi"))
    return both.select(*PAIR, F.lit("dup_coverage").alias("reason"),
                       F.lit(COVERAGE_ATTR).alias("attr")).select(*EVIDENCE_COLUMNS)


def match_prescriber(pairs: DataFrame, rx_facts: DataFrame, policy: Policy) -> DataFrame:
    """Some pharmacy prescriber NPI of side 1 equals one of side 2; names are not compared."""
    facts = rx_facts
    if not policy.blank_prescriber_matches:
        facts = facts.filter(~is_blank(F.col("npi")))
    rows = fact_rows(facts, "rx_npi", F.col("npi"))
    return match_sides(pairs, rows, rows)
