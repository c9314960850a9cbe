"""How members were known when they were treated.

Names, birth dates and SSNs change over the years. A claim is tied to the identity that the archive held on its service date, so a
claim under a maiden name or a corrected SSN is not taken for a stranger's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlink.schemas import MEMBER

IDENTITY = ["last_name", "first_name", "dob", "gender", "ssn"]


def daily_identities(archive: DataFrame) -> DataFrame:
    """Each member's ``identity`` from ``known_since`` until the day before ``until``, and whether it is ``outdated`` by now.

    The last version archived on a day holds; of versions archived at the same time, the greatest in the order of ``IDENTITY``.
    """
    version = F.struct("archived_at", F.struct(*IDENTITY).alias("identity"))
    days = archive.groupBy(*MEMBER, F.to_date("archived_at").alias("known_since")).agg(F.max(version)["identity"].alias("identity"))
    by_day = Window.partitionBy(*MEMBER).orderBy("known_since")
    latest = F.last("identity").over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return days.withColumns({"until": F.lead("known_since").over(by_day), "outdated": ~F.col("identity").eqNullSafe(latest)})


def identity_at_service(claim: DataFrame, archive: DataFrame) -> DataFrame:
    """Each claim with its member's identity as of the service date; nulls where the member was not known yet.

    Claims meet identities by member and year, so that those of a member with very many of both are not all compared.
    """
    key = [*MEMBER, "year"]
    claims = claim.select("claim_sk", *MEMBER, "service_date").distinct().withColumn("year", F.year("service_date"))
    known = daily_identities(archive).join(claims.select(*key).distinct(), MEMBER).filter(
        "year between year(known_since) and coalesce(year(until), year)")
    c, k = claims.alias("c"), known.alias("k")
    same = [F.col(f"c.{name}") == F.col(f"k.{name}") for name in key]
    in_force = [F.col("service_date") >= F.col("known_since"), F.col("until").isNull() | (F.col("service_date") < F.col("until"))]
    return c.join(k, [*same, *in_force], "left").select(
        "claim_sk", *(f"c.{name}" for name in MEMBER), "service_date", "known_since", *(f"identity.{name}" for name in IDENTITY), "outdated")
