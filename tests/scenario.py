"""A small hand-built set of tenant and person-index tables, one queued pair per situation.

All people, identifiers and provider numbers here are made up for the tests.
Sources: ALDER_ODS hosts tenant '2', BIRCH_ODS tenant '3', CEDAR_ODS the
retired tenant '1'; ELM_ODS_BAK is a stale backup that must never be read.
Recent claims are dated 2026-06-01, inside the one-year look-back of the
2026-10-01 run time.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from memberlink.schemas import TABLE_SCHEMAS

A, B, R, BAK = "ALDER_ODS", "BIRCH_ODS", "CEDAR_ODS", "ELM_ODS_BAK"
TENANT = {A: "2", B: "3", R: "1", BAK: "3"}
RECENT = dt.date(2026, 6, 1)
OLD = dt.date(2024, 6, 1)
OPEN_END = dt.date(9999, 12, 31)


class Builder:
    def __init__(self):
        self.rows = {name: [] for name in TABLE_SCHEMAS}
        self._person_id = 1000
        self._claim_sk = 5000
        self.person_of = {}

    def add(self, table: str, **values):
        fields = TABLE_SCHEMAS[table].fieldNames()
        unknown = set(values) - set(fields)
        assert not unknown, unknown
        self.rows[table].append(tuple(values.get(f) for f in fields))

    def member(self, source, sk, last, first, dob, gender="F", ssn=None, master=None, address=None,
               hicn=None, person=True):
        tenant = TENANT[source]
        self.add("member_archive", source_id=source, tenant_id=tenant, member_sk=sk, last_name=last,
                 first_name=first, dob=dt.date.fromisoformat(dob), gender=gender, ssn=ssn,
                 archived_at=dt.datetime(2025, 1, 1))
        self.add("member_master", source_id=source, member_sk=sk, master_id=master or f"M-{source}-{sk}",
                 subscriber_sk=sk)
        if address:
            zip_code, phone, email = address
            self.add("member_address", source_id=source, member_sk=sk, address_type="HOME",
                     address_line=f"{sk} Main St", zip=zip_code, phone=phone, email=email)
        if hicn:
            self.add("member_hicn", source_id=source, member_sk=sk, hicn=hicn)
        if person and source != BAK:
            self._person_id += 1
            self.person_of[(source, sk)] = self._person_id
            self.add("person", person_id=self._person_id, tenant_id=tenant, member_sk=sk, last_name=last,
                     first_name=first, dob=dt.date.fromisoformat(dob), gender=gender, ssn=ssn)

    def provider(self, source, sk, npi, provider_id=None, prescriber_id=None):
        self.add("provider", source_id=source, provider_sk=sk, provider_id=provider_id or f"P{sk}",
                 npi=npi, prescriber_id=prescriber_id)

    def claim(self, source, member_sk, provider_sk, lines=1, service=RECENT):
        self._claim_sk += 1
        self.add("claim", source_id=source, tenant_id=TENANT[source], member_sk=member_sk,
                 claim_sk=self._claim_sk, provider_sk=provider_sk, service_date=service,
                 loaded_at=dt.datetime(2026, 7, 1))
        for line in range(1, lines + 1):
            self.add("claim_line", source_id=source, claim_sk=self._claim_sk, line_no=line,
                     encounter_id=self._claim_sk * 10 + line, paid_amount=10.0)

    def pcp(self, source, member_sk, provider_sk):
        self.add("member_provider", source_id=source, tenant_id=TENANT[source], member_sk=member_sk,
                 provider_sk=provider_sk, assigned_date=dt.date(2025, 1, 1))

    def coverage(self, source, member_sk, lob_id, primary):
        self.add("coverage", source_id=source, tenant_id=TENANT[source], member_sk=member_sk,
                 eff_date=dt.date(2020, 1, 1), term_date=OPEN_END, deleted_ind="N", lob_id=lob_id,
                 primary_ind=primary)

    def fill(self, source, member_sk, prescriber_id, sk):
        self.add("rx_claim", rx_claim_sk=sk, source_id=source, tenant_id=TENANT[source], member_sk=member_sk,
                 prescriber_id=prescriber_id, fill_date=RECENT, ndc_code="0001", days_supply=30)

    def queue(self, link_id, side1, side2):
        self.add("candidate_pair", link_id=link_id, match_id=link_id + 1,
                 linked_person_id=self.person_of.get(side1, side1 if isinstance(side1, int) else None),
                 matched_person_id=self.person_of.get(side2, side2 if isinstance(side2, int) else None),
                 match_score=0.9, status="OPEN", queued_at=dt.datetime(2026, 9, 1))

    def write(self, spark: SparkSession, root: str) -> str:
        for name, rows in self.rows.items():
            (spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1)
             .write.parquet(os.path.join(root, f"{name}.parquet")))
        return root


def build() -> Builder:
    b = Builder()
    # Shared SSN, different names: first-pass SSN match.
    b.member(A, 1, "SMITH", "JOHN", "1980-01-01", "M", ssn="111223333")
    b.member(B, 1, "Smith", "Jon", "1990-01-01", "M", ssn="111223333")
    b.member(BAK, 1, "SMITH", "JON", "1990-01-01", "M", ssn="000111222")  # stale backup copy
    b.queue(10, (A, 1), (B, 1))
    # Same name codes and birth date, two recent lines each with one NPI: claims-provider match.
    b.member(A, 2, "BROWN", "ANNA", "1970-05-05", address=("10001", "5550001", None))
    b.member(B, 2, "BROWN", "ANA", "1970-05-05", address=("20002", "5550002", None))
    b.provider(A, 10, "5550000001")
    b.provider(B, 10, "5550000001")
    b.claim(A, 2, 10, lines=2)
    b.claim(B, 2, 10, lines=1)
    b.claim(B, 2, 10, lines=1)
    b.queue(20, (A, 2), (B, 2))
    # Side 1's claims provider is side 2's primary-care provider.
    b.member(A, 3, "GREEN", "MARY", "1960-03-03", address=("10003", None, None))
    b.member(B, 3, "GREEN", "MARIE", "1960-03-03", address=("20003", None, None))
    b.provider(A, 11, "5550000002")
    b.provider(B, 11, "5550000002")
    b.provider(B, 19, "9999999999", provider_id="dmy19")  # placeholder, never attributed
    b.claim(A, 3, 11)
    b.pcp(B, 3, 11)
    b.pcp(B, 3, 19)
    b.queue(30, (A, 3), (B, 3))
    # No recent claims on either side (an old one does not count).
    b.member(A, 4, "WHITE", "TOM", "1950-01-01", "M")
    b.member(B, 4, "WHITE", "TOM", "1951-01-01", "M")
    b.claim(A, 4, 11, lines=3, service=OLD)
    b.queue(40, (A, 4), (B, 4))
    # A side in the retired tenant.
    b.member(R, 5, "BLACK", "JAMES", "1945-01-01", "M")
    b.member(A, 5, "GRAY", "LUCY", "1946-01-01")
    b.provider(A, 12, "5550000003")
    b.claim(A, 5, 12)
    b.queue(50, (R, 5), (A, 5))
    # Primary-care match with a retired side: MERGE and DELETE as written, MERGE only when guarded.
    b.member(R, 6, "STONE", "KIM", "1955-02-02", address=("30006", None, None))
    b.member(B, 6, "STONE", "KIM", "1955-02-02", address=("20006", None, None))
    b.provider(R, 13, "5550000004")
    b.provider(B, 13, "5550000004")
    b.claim(R, 6, 13)
    b.pcp(B, 6, 13)
    b.queue(60, (R, 6), (B, 6))
    # Both hold active Medicare and share name codes; birth dates differ.
    b.member(A, 7, "JONES", "NED", "1940-01-01", "M")
    b.member(B, 7, "JONES", "NED", "1941-01-01", "M")
    b.claim(A, 7, 12)
    b.coverage(A, 7, 1, "N")
    b.coverage(B, 7, 1, "N")
    b.queue(70, (A, 7), (B, 7))
    # Same tenant, both with active primary coverage, different people.
    b.member(A, 8, "ADAMS", "EVE", "1965-01-01")
    b.member(A, 9, "CLARK", "PAT", "1966-01-01")
    b.claim(A, 8, 12)
    b.coverage(A, 8, 2, "Y")
    b.coverage(A, 9, 3, "Y")
    b.queue(80, (A, 8), (A, 9))
    # Nothing decides it; both saw prescribers with one NPI.
    b.member(A, 10, "FORD", "DAN", "1970-01-01", "M")
    b.member(B, 10, "HILL", "BELL", "1971-01-01", "M")
    b.claim(A, 10, 12)
    b.provider(A, 14, "5550000005", prescriber_id="RX1")
    b.provider(B, 14, "5550000005", prescriber_id="RX2")
    b.fill(A, 10, "RX1", 1)
    b.fill(B, 10, "RX2", 2)
    b.fill(B, 10, "RX2", 2)  # resubmitted fill
    b.queue(90, (A, 10), (B, 10))
    # Like-named, same birth date and gender, no address: ZIP match on NULLs as written.
    b.member(A, 11, "ROSE", "ANN", "1980-02-02")
    b.member(B, 11, "ROSE", "ANN", "1980-02-02")
    b.queue(100, (A, 11), (B, 11))
    # Blank SSNs: rejected in the first pass, accepted in the second as written.
    b.member(A, 12, "CRUZ", "TOM", "1982-01-01", "M", ssn="  ", address=("10012", None, None))
    b.member(B, 12, "KIM", "PAT", "1983-01-01", "M", ssn="  ", address=("20012", None, None))
    b.queue(110, (A, 12), (B, 12))
    # Propagation: side 1 inherits the e-mail of its confirmed partner and matches a third member.
    b.member(A, 13, "JONES", "KIM", "1985-05-05", ssn="999887777")
    b.member(B, 13, "JONES", "KIM", "1985-05-05", ssn="999887777",
             address=("10013", "5551234567", "kim@x.test  "))
    b.member(B, 14, "JONES", "KIM", "1985-05-05", address=("20014", "5559999999", "kim@x.test"))
    b.queue(120, (A, 13), (B, 13))
    b.queue(130, (A, 13), (B, 14))
    # Prescribers without an NPI: '' matches '' as written, never when guarded.
    b.member(A, 15, "BELL", "ROSE", "1975-01-01")
    b.member(B, 15, "HILL", "NED", "1976-01-01", "M")
    b.claim(A, 15, 12)
    b.provider(A, 15, None, prescriber_id="RX3")
    b.provider(B, 15, None, prescriber_id="RX4")
    b.fill(A, 15, "RX3", 3)
    b.fill(B, 15, "RX4", 4)
    b.queue(140, (A, 15), (B, 15))
    # Queue rows that lose a side: missing linked person, null and missing matched person.
    b.queue(200, 999999, (A, 1))
    b.queue(210, (A, 1), None)
    b.queue(220, (A, 1), 888888)
    return b


# Expected outcomes per link id; each pair's match id is its link id plus one.
AS_WRITTEN_OUTCOMES = {
    10: {"merge"}, 20: {"merge"}, 30: {"merge"}, 40: {"no_activity"}, 50: {"delete"},
    60: {"merge", "delete"}, 70: {"ignore"}, 80: {"ignore"}, 90: {"unresolved"}, 100: {"merge"},
    110: {"merge"}, 120: {"merge"}, 130: {"merge"}, 140: {"unresolved"},
}
GUARDED_OUTCOMES = {**AS_WRITTEN_OUTCOMES, 60: {"merge"}, 100: {"no_activity"}, 110: {"no_activity"}}
