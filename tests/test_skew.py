"""The shared-identifier report finds every heavily shared value within the allowed error."""

from __future__ import annotations

from memberlink.operators.audits import identifier_block_skew


def test_counts_against_exact(spark):
    rows = []
    held = {"0000000000": 400, "5551234567": 104, "5550000000": 99, "": 130, "1": 3}
    offset = 0
    for value, members in held.items():
        for m in range(offset, offset + members):
            # Every member holds the value twice, as different variants do.
            rows += [("2", m, value, None), ("2", m, value, "x")]
        offset += members
    for m in range(150):
        rows.append(("3", m, None, "000000000"))
    variants = spark.createDataFrame(rows, "tenant_id string, member_sk bigint, phone string, ssn string")
    got = {(r["kind"], r["value"]): r["members"] for r in identifier_block_skew(variants).collect()}
    exact = {("phone", v): n for v, n in held.items()}
    exact[("ssn", "000000000")] = 150
    exact[("ssn", "x")] = sum(held.values())
    for key, n in exact.items():
        if n >= 105:
            assert key in got and abs(got[key] - n) <= 0.05 * n, key
        elif n < 95:
            assert key not in got, key
    assert set(got) <= {k for k, n in exact.items() if n >= 95}


def _hot_block(spark, members: int):
    """Members who all share name codes, birth date, gender and a placeholder phone and SSN (made up)."""
    import datetime as dt
    rows = [("2", m, f"M{m}", "SM0", "JN", dt.date(1980, 1, 1), "M", "0000000000", f"{m:05d}", "000000000")
            for m in range(members)]
    # One member with the same values twice, under one master id: never a hit with itself.
    rows.append(("2", 0, "M0", "SM0", "JN", dt.date(1980, 1, 1), "M", "0000000000", "99999", "000000000"))
    return spark.createDataFrame(rows, "tenant_id string, member_sk bigint, master_id string, last_code string, "
                                       "first_code string, dob date, gender string, phone string, zip string, ssn string")


def test_hot_audit_block_counts_every_pair(spark):
    from memberlink.operators.audits import audit_phone, audit_ssn
    n = 120
    variants = _hot_block(spark, n)
    queue = spark.createDataFrame([("2", 0, "2", 1), ("2", 3, "2", 2)],
                                  "p1_tenant_id string, p1_member_sk bigint, p2_tenant_id string, p2_member_sk bigint")
    # Member 0 has two ZIPs, so each of its phone hits appears once per ZIP on its side.
    ordered = n * (n - 1)
    phone_rows = ordered + 2 * (n - 1)
    assert audit_ssn(variants, queue).count() == ordered - 2
    assert audit_ssn(variants, queue, guarded=True).count() == ordered // 2 - 2
    # Queued (0, 1) drops both ZIP rows of member 0 in that orientation; (3, 2) drops one row.
    assert audit_phone(variants, queue).count() == phone_rows - 2 - 1
    guarded = audit_phone(variants, queue, guarded=True)
    assert guarded.filter("member_sk_x >= member_sk_y").count() == 0
    assert guarded.count() == ordered // 2 + (n - 1) - 2 - 1


def test_large_audit_block_runs_in_parts_with_every_row(spark, monkeypatch):
    from memberlink.operators import audits
    members = [("1", k, f"m{k % 7}", "SM0", "AN", None, "F", "000000000") for k in range(60)]  # one placeholder block
    variants = spark.createDataFrame(members, "tenant_id string, member_sk long, master_id string, last_code string, "
                                              "first_code string, dob date, gender string, ssn string")
    pairs = spark.createDataFrame([], "p1_tenant_id string, p1_member_sk long, p2_tenant_id string, p2_member_sk long")
    whole = audits.audit_ssn(variants, pairs).collect()
    monkeypatch.setattr(audits, "PART_ROWS", 9)
    assert sorted(audits.audit_ssn(variants, pairs).collect(), key=str) == sorted(whole, key=str)
    assert len(whole) == sum(a[2] != b[2] for a in members for b in members)


def test_audits_need_only_keys_with_several_master_ids(spark):
    """All members and their numbers are made up for the test."""
    import datetime as dt

    from memberlink.operators.audits import alike_variants, audit_phone, audit_ssn
    born = dt.date(1980, 1, 1)
    rows = [("2", 1, "A", "SM0", "JN", born, "M", "5551230001", "11111", "123456781"),
            ("2", 2, "B", "SM0", "JN", born, "M", "5551230001", "22222", "123456781"),
            ("2", 2, "B", "SM0", "JN", born, "M", "5551230001", "22222", "123456781"),  # a row twice
            ("2", 3, "A", "PRN", None, None, None, "5551230002", "11111", "123456782"),  # missing keys are equal
            ("3", 4, "B", "PRN", None, None, None, "5551230002", "", "123456782"),
            ("3", 5, "C", None, "PRN", None, None, "5551230002", "33333", "123456782"),
            ("3", 6, None, "KNT", "AN", born, "F", "5551230003", "44444", "123456783"),
            ("3", 7, "D", "KNT", "AN", born, "F", "5551230003", "44444", "123456783"),
            ("3", 8, "E", "LN", "AN", born, "F", "5551230004", "44444", "123456784"),  # two members, one master id
            ("3", 9, "E", "LN", "AN", born, "F", "5551230004", "44444", "123456784")]
    variants = spark.createDataFrame(rows, "tenant_id string, member_sk bigint, master_id string, last_code string, "
                                           "first_code string, dob date, gender string, phone string, zip string, ssn string")
    queue = spark.createDataFrame([], "p1_tenant_id string, p1_member_sk bigint, p2_tenant_id string, p2_member_sk bigint")
    alike = alike_variants(variants)
    kept = {row.member_sk for row in alike.collect()}
    assert {1, 2, 3, 4} <= kept and not kept & {6, 7, 8, 9}
    for audit, guarded, hits in ((audit_phone, False, 4), (audit_phone, True, 1), (audit_ssn, False, 4), (audit_ssn, True, 1)):
        found = sorted(map(tuple, audit(alike, queue, guarded).collect()), key=str)
        assert found == sorted(map(tuple, audit(variants, queue, guarded).collect()), key=str) and len(found) == hits
    assert alike_variants(variants.limit(0)).count() == 0
