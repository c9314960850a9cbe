"""Declared schemas of the tenant and person-index tables, and shared column lists."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _TS, _F = (T.StringType(), T.LongType(), T.IntegerType(), T.DateType(),
                           T.TimestampType(), T.DoubleType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "member_archive": _schema(("source_id", _S), ("tenant_id", _S), ("member_sk", _L),
                              ("last_name", _S), ("first_name", _S), ("dob", _D),
                              ("gender", _S), ("ssn", _S), ("archived_at", _TS)),
    "member_master": _schema(("source_id", _S), ("member_sk", _L), ("master_id", _S),
                             ("subscriber_sk", _L)),
    "member_address": _schema(("source_id", _S), ("member_sk", _L), ("address_type", _S),
                              ("address_line", _S), ("zip", _S), ("phone", _S), ("email", _S)),
    "member_hicn": _schema(("source_id", _S), ("member_sk", _L), ("hicn", _S)),
    "provider": _schema(("source_id", _S), ("provider_sk", _L), ("provider_id", _S),
                        ("npi", _S), ("prescriber_id", _S)),
    "claim": _schema(("source_id", _S), ("tenant_id", _S), ("member_sk", _L), ("claim_sk", _L),
                     ("provider_sk", _L), ("service_date", _D), ("loaded_at", _TS)),
    "claim_line": _schema(("source_id", _S), ("claim_sk", _L), ("line_no", _I),
                          ("encounter_id", _L), ("paid_amount", _F)),
    "member_provider": _schema(("source_id", _S), ("tenant_id", _S), ("member_sk", _L),
                               ("provider_sk", _L), ("assigned_date", _D)),
    "coverage": _schema(("source_id", _S), ("tenant_id", _S), ("member_sk", _L),
                        ("eff_date", _D), ("term_date", _D), ("deleted_ind", _S),
                        ("lob_id", _I), ("primary_ind", _S)),
    "rx_claim": _schema(("rx_claim_sk", _L), ("source_id", _S), ("tenant_id", _S),
                        ("member_sk", _L), ("prescriber_id", _S), ("fill_date", _D),
                        ("ndc_code", _S), ("days_supply", _I)),
    "person": _schema(("person_id", _L), ("tenant_id", _S), ("member_sk", _L),
                      ("last_name", _S), ("first_name", _S), ("zip", _S), ("phone", _S),
                      ("email", _S), ("last_code", _S), ("first_code", _S), ("dob", _D),
                      ("ssn", _S), ("gender", _S)),
    "candidate_pair": _schema(("link_id", _L), ("match_id", _L), ("linked_person_id", _L),
                              ("matched_person_id", _L), ("match_score", _F),
                              ("status", _S), ("queued_at", _TS)),
}

# Tables held once per tenant database; each row carries its database in source_id.
TENANT_TABLES = ("member_archive", "member_master", "member_address", "member_hicn", "provider",
                 "claim", "claim_line", "member_provider", "coverage", "rx_claim")
# Tables of the central person index.
INDEX_TABLES = ("person", "candidate_pair")

PAIR = ["link_id", "match_id"]
MEMBER = ["tenant_id", "member_sk"]
NAME_CODES = ["last_code", "first_code"]

HISTORY_COLUMNS = ["source_id", "tenant_id", "member_sk", "last_name", "first_name", "dob",
                   "gender", "ssn"]
VARIANT_COLUMNS = ["tenant_id", "member_sk", "last_name", "first_name", "dob", "gender",
                   "subscriber_sk", "ssn", "master_id", "email", "phone", "zip", "hicn"]
CODED_VARIANT_COLUMNS = VARIANT_COLUMNS + ["last_code", "first_code"]

# Person-index fields carried for each side of a queued pair, in output order.
PAIR_SIDE_FIELDS = ["tenant_id", "person_id", "last_name", "first_name", "zip", "phone", "email",
                    "last_code", "first_code", "dob", "ssn", "member_sk", "gender"]
PAIR_COLUMNS = PAIR + [f"p1_{c}" for c in PAIR_SIDE_FIELDS] + [f"p2_{c}" for c in PAIR_SIDE_FIELDS]
PAIR_MEMBER_KEYS = ["p1_tenant_id", "p2_tenant_id", "p1_member_sk", "p2_member_sk"]

EVIDENCE_COLUMNS = PAIR + ["reason", "attr"]

# Reason columns of the three reports, in output order.
EXACT_REASONS = ["ssn", "phone", "email", "subscriber", "hicn", "zip"]
MERGE_REASONS = EXACT_REASONS + ["claim_npi", "pcp_npi"]
IGNORE_REASONS = ["dup_coverage", "dup_medicare"]
RX_REASONS = ["rx_npi"]
