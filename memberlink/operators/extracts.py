"""Extracts: member identity variants, the pair queue and per-member facts.

Every join among tenant tables matches on ``source_id`` as well as the
surrogate key, because keys are per-database sequences. The surrogate key comes
first, as rows are sorted much faster by a number that tells most of them apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlink.policy import as_of_bounds
from memberlink.schemas import CODED_VARIANT_COLUMNS, HISTORY_COLUMNS, PAIR_SIDE_FIELDS


def member_history(archive: DataFrame) -> DataFrame:
    """Distinct name, birth date, gender and SSN versions of each member.

    ``archived_at`` is dropped before ``distinct`` so that versions differing
    only in archive time, and rows loaded twice, collapse early.
    """
    return archive.select(*HISTORY_COLUMNS).distinct()


def member_variants(history: DataFrame, master: DataFrame, address: DataFrame,
                    hicn: DataFrame, distinct: bool = True) -> DataFrame:
    """Every identity variant of every member (13 columns, distinct), with its name codes if ``history`` has them.

    History joins master rows of the same source (members without one vanish)
    and keeps members without an address or Medicare number. Emails lose
    trailing spaces and ZIPs are cut to five characters; nothing else is cleaned.
    Without ``distinct``, a variant known to several sources comes once for each,
    which spares sending all variants over the network again.
    """
    key = ["member_sk", "source_id"]
    joined = (history
              .join(master.select(*key, "master_id", "subscriber_sk"), key, "inner")
              .join(address.select(*key, "email", "phone", "zip"), key, "left")
              .join(hicn.select(*key, "hicn"), key, "left"))
    cleaned = joined.withColumn("email", F.rtrim("email")).withColumn("zip", F.substring("zip", 1, 5))
    columns = [column for column in CODED_VARIANT_COLUMNS if column in cleaned.columns]
    if distinct:
        return cleaned.select(*columns).distinct()
    return cleaned.select("source_id", *columns).distinct().drop("source_id")


def candidate_pairs(queue: DataFrame, person: DataFrame) -> DataFrame:
    """Queued pairs with both sides' person-index demographics (28 columns).

    Side 1 is the linked person and side 2 the matched person; queue rows
    whose persons are missing vanish (see :func:`queue_rejects`).
    """
    def side(prefix: str) -> DataFrame:
        cols = [(F.substring("zip", 1, 5) if c == "zip" else F.col(c)).alias(f"{prefix}_{c}")
                for c in PAIR_SIDE_FIELDS]
        return person.select(*cols)

    p1, p2 = side("p1"), side("p2")
    pairs = (queue.select("link_id", "match_id", "linked_person_id", "matched_person_id")
             .join(p1, F.col("linked_person_id") == F.col("p1_person_id"), "inner")
             .join(p2, F.col("matched_person_id") == F.col("p2_person_id"), "inner"))
    return pairs.select("link_id", "match_id", *p1.columns, *p2.columns)


def queue_rejects(queue: DataFrame, person: DataFrame) -> DataFrame:
    """Queue rows that :func:`candidate_pairs` drops, with the reason."""
    ids = person.select(F.col("person_id")).distinct()
    linked = ids.select(F.col("person_id").alias("linked_person_id"), F.lit(True).alias("_linked"))
    matched = ids.select(F.col("person_id").alias("matched_person_id"), F.lit(True).alias("_matched"))
    flagged = (queue.select("link_id", "match_id", "linked_person_id", "matched_person_id")
               .join(linked, "linked_person_id", "left")
               .join(matched, "matched_person_id", "left"))
    problem = (F.when(F.col("_linked").isNull(), F.lit("linked_missing"))
               .when(F.col("matched_person_id").isNull(), F.lit("matched_null"))
               .when(F.col("_matched").isNull(), F.lit("matched_missing")))
    return (flagged.withColumn("problem", problem)
            .filter(F.col("problem").isNotNull())
            .select("link_id", "match_id", "linked_person_id", "matched_person_id", "problem"))


def years_before(moment: dt.datetime, years: int) -> dt.datetime:
    """``moment`` minus whole years; 29 February falls back to the 28th."""
    year = moment.year - years
    try:
        return moment.replace(year=year)
    except ValueError:
        return moment.replace(year=year, day=28)


def _npi10(col: str = "npi") -> Column:
    return F.substring(F.col(col), 1, 10)


def claims_in_lookback(claim: DataFrame, as_of: dt.datetime, lookback_years: int = 1) -> DataFrame:
    """Claims whose service date, taken at midnight, is strictly after ``as_of`` minus the look-back; future dates count too."""
    return claim.filter(F.col("service_date") > F.lit(years_before(as_of, lookback_years).date()))


def recent_claims(claim: DataFrame, provider: DataFrame, as_of: dt.datetime, lookback_years: int = 1) -> DataFrame:
    """Claims in the look-back with their member and 10-character NPI. Claims missing a provider vanish."""
    claims = claims_in_lookback(claim, as_of, lookback_years).select("source_id", "claim_sk", "provider_sk", "tenant_id", "member_sk")
    return (claims.join(provider.select("source_id", "provider_sk", _npi10().alias("npi")), ["provider_sk", "source_id"], "inner")
            .drop("provider_sk"))


def encounter_lines(claim_line: DataFrame) -> DataFrame:
    """The claims of lines with an encounter, one row per line."""
    return claim_line.filter(F.col("encounter_id").isNotNull()).select("source_id", "claim_sk")


def claim_provider_counts(claim: DataFrame, claim_line: DataFrame, provider: DataFrame,
                          as_of: dt.datetime, lookback_years: int = 1) -> DataFrame:
    """Lines with an encounter of recent claims, per member and 10-character NPI.

    A header stored twice counts its lines twice. Lines look their claim up in
    a hash table, as there are far more of them to sort.
    """
    return (encounter_lines(claim_line)
            .join(recent_claims(claim, provider, as_of, lookback_years).hint("shuffle_hash"), ["claim_sk", "source_id"], "inner")
            .groupBy("tenant_id", "member_sk", "npi")
            .agg(F.count(F.lit(1)).alias("claim_lines")))


def _real_providers(provider: DataFrame, placeholder_prefix: str) -> DataFrame:
    """Providers with an id that is not a placeholder (prefix in any case)."""
    return provider.filter(F.col("provider_id").isNotNull()
                           & ~F.col("provider_id").ilike(f"{placeholder_prefix}%"))


def pcp_attributions(member_provider: DataFrame, provider: DataFrame,
                     placeholder_prefix: str = "DMY") -> DataFrame:
    """Distinct member and primary-care NPI, without placeholder providers."""
    providers = _real_providers(provider, placeholder_prefix).select(
        "source_id", "provider_sk", _npi10().alias("npi"))
    return (member_provider.select("source_id", "provider_sk", "tenant_id", "member_sk")
            .join(providers, ["provider_sk", "source_id"], "inner")
            .select("tenant_id", "member_sk", "npi")
            .distinct())


def _span_contains(as_of: dt.datetime) -> Column:
    first, last = as_of_bounds(as_of)
    return (F.col("eff_date") <= F.lit(first)) & (F.col("term_date") >= F.lit(last))


def active_coverage(coverage: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Undeleted spans that contain ``as_of``, as stored."""
    return coverage.filter((F.col("deleted_ind") == "N") & _span_contains(as_of))


def active_medicare_members(coverage: DataFrame, as_of: dt.datetime, lob_id: int = 1) -> DataFrame:
    """Members with undeleted spans of the given line of business that contain ``as_of``."""
    return (active_coverage(coverage, as_of).filter(F.col("lob_id") == lob_id)
            .groupBy("tenant_id", "member_sk")
            .agg(F.count(F.lit(1)).alias("spans")))


def active_primary_coverage(coverage: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Undeleted primary spans that contain ``as_of``, one row per stored span."""
    return (active_coverage(coverage, as_of).filter(F.col("primary_ind") == "Y")
            .select("tenant_id", "member_sk", "eff_date", "term_date"))


def rx_prescribers(rx_claim: DataFrame, provider: DataFrame,
                   placeholder_prefix: str = "DMY") -> DataFrame:
    """Distinct member and prescriber NPI from pharmacy fills; a missing NPI becomes ''."""
    providers = _real_providers(provider, placeholder_prefix).select(
        "source_id", "prescriber_id", F.coalesce(_npi10(), F.lit("")).alias("npi"))
    return (rx_claim.select("source_id", "prescriber_id", "tenant_id", "member_sk")
            .join(providers, ["source_id", "prescriber_id"], "inner")
            .select("tenant_id", "member_sk", "npi")
            .distinct())


def member_demographics(variants: DataFrame) -> DataFrame:
    """Distinct name codes and birth date per member, the only fields fact rules read."""
    return variants.select("tenant_id", "member_sk", "last_code", "first_code", "dob").distinct()


def attach_demographics(facts: DataFrame, variants: DataFrame) -> DataFrame:
    """Repeat each member fact for every (name codes, birth date) of its member.

    Facts of members without a variant vanish. The variants are narrowed and
    deduplicated first, so addresses and subscriber rows do not multiply facts.
    """
    return facts.join(member_demographics(variants), ["tenant_id", "member_sk"], "inner")
