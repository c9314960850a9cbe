-- Expected results of a whole adjudication run, in DuckDB SQL, written rule by
-- rule in the most direct form. Tests compare every job with these views.
-- Inputs: the tables registered as views under their own names, plus
-- name_code(name, code) holding the primary Double Metaphone code of each name
-- (DuckDB has no phonetic encoder). Switches, set with SET VARIABLE:
--   guarded       NULL never matches; blank ssn, phone, email, hicn, npi never match
--   pcp_left_pcp  side 1 of the primary-care rule reads primary-care facts
--   retired_both  the delete list needs both sides in the retired tenant
--   medicare_cross the double-Medicare rule needs different tenants
--   rx_no_blank   prescribers without an NPI never match
-- Every step is a table (DuckDB does not expand a table macro inside itself,
-- and deep view nesting binds slowly); run the script again after changing a switch.
-- The run time is 2026-10-01 12:00:00.

CREATE OR REPLACE MACRO keq(a, b) AS (a = b OR (NOT getvariable('guarded') AND a IS NULL AND b IS NULL));
CREATE OR REPLACE MACRO blank(x) AS (trim(x, ' ' || chr(9) || chr(13) || chr(10)) = '');
CREATE OR REPLACE MACRO live(s) AS (s LIKE '%\_ODS' ESCAPE '\');

CREATE OR REPLACE TABLE v_history AS
SELECT DISTINCT source_id, tenant_id, member_sk, last_name, first_name, dob, gender, ssn
FROM member_archive WHERE live(source_id);

CREATE OR REPLACE TABLE v_variants AS
SELECT DISTINCT h.tenant_id, h.member_sk, h.last_name, h.first_name, h.dob, h.gender, m.subscriber_sk,
       h.ssn, m.master_id, rtrim(a.email, ' ') AS email, a.phone, left(a.zip, 5) AS zip, x.hicn
FROM v_history h
JOIN member_master m ON m.source_id = h.source_id AND m.member_sk = h.member_sk
LEFT JOIN member_address a ON a.source_id = h.source_id AND a.member_sk = h.member_sk
LEFT JOIN member_hicn x ON x.source_id = h.source_id AND x.member_sk = h.member_sk;

CREATE OR REPLACE TABLE v_coded AS
SELECT v.*, l.code AS last_code, f.code AS first_code
FROM v_variants v
LEFT JOIN name_code l ON l.name = v.last_name
LEFT JOIN name_code f ON f.name = v.first_name;

CREATE OR REPLACE TABLE v_pairs AS
SELECT c.link_id, c.match_id,
       a.tenant_id AS p1_tenant_id, a.person_id AS p1_person_id, a.last_name AS p1_last_name,
       a.first_name AS p1_first_name, left(a.zip, 5) AS p1_zip, a.phone AS p1_phone, a.email AS p1_email,
       a.last_code AS p1_last_code, a.first_code AS p1_first_code, a.dob AS p1_dob, a.ssn AS p1_ssn,
       a.member_sk AS p1_member_sk, a.gender AS p1_gender,
       b.tenant_id AS p2_tenant_id, b.person_id AS p2_person_id, b.last_name AS p2_last_name,
       b.first_name AS p2_first_name, left(b.zip, 5) AS p2_zip, b.phone AS p2_phone, b.email AS p2_email,
       b.last_code AS p2_last_code, b.first_code AS p2_first_code, b.dob AS p2_dob, b.ssn AS p2_ssn,
       b.member_sk AS p2_member_sk, b.gender AS p2_gender
FROM candidate_pair c
JOIN person a ON a.person_id = c.linked_person_id
JOIN person b ON b.person_id = c.matched_person_id;

-- Exact rules over a pair set with side-1 variants, side-2 variants and side-2 phone variants.
CREATE OR REPLACE MACRO exact_rules(pair_set, left_set, right_set, phone_set, blank_checks) AS TABLE
WITH l AS (SELECT p.link_id, p.match_id, v.* FROM query_table(pair_set) p JOIN query_table(left_set) v
           ON v.tenant_id = p.p1_tenant_id AND v.member_sk = p.p1_member_sk),
     r AS (SELECT p.link_id, p.match_id, v.* FROM query_table(pair_set) p JOIN query_table(right_set) v
           ON v.tenant_id = p.p2_tenant_id AND v.member_sk = p.p2_member_sk),
     rp AS (SELECT p.link_id, p.match_id, v.* FROM query_table(pair_set) p JOIN query_table(phone_set) v
            ON v.tenant_id = p.p2_tenant_id AND v.member_sk = p.p2_member_sk)
SELECT DISTINCT l.link_id, l.match_id, 'ssn' AS reason, l.ssn AS attr
FROM l JOIN r ON r.link_id = l.link_id AND r.match_id = l.match_id
WHERE l.ssn = r.ssn AND NOT (blank_checks AND blank(l.ssn))
UNION
SELECT DISTINCT l.link_id, l.match_id, 'phone', l.phone
FROM l JOIN rp r ON r.link_id = l.link_id AND r.match_id = l.match_id
WHERE keq(l.last_code, r.last_code) AND keq(l.first_code, r.first_code) AND keq(l.dob, r.dob)
  AND l.phone = r.phone AND NOT (blank_checks AND blank(l.phone))
UNION
SELECT DISTINCT l.link_id, l.match_id, 'email', l.email
FROM l JOIN r ON r.link_id = l.link_id AND r.match_id = l.match_id
WHERE keq(l.last_code, r.last_code) AND keq(l.first_code, r.first_code) AND keq(l.dob, r.dob)
  AND l.email = r.email AND NOT (blank_checks AND blank(l.email))
UNION
SELECT DISTINCT l.link_id, l.match_id, 'subscriber', CAST(l.subscriber_sk AS VARCHAR)
FROM l JOIN r ON r.link_id = l.link_id AND r.match_id = l.match_id
WHERE l.tenant_id = r.tenant_id AND keq(l.last_code, r.last_code) AND keq(l.first_code, r.first_code)
  AND keq(l.dob, r.dob) AND l.subscriber_sk = r.subscriber_sk
UNION
SELECT DISTINCT l.link_id, l.match_id, 'hicn', l.hicn
FROM l JOIN r ON r.link_id = l.link_id AND r.match_id = l.match_id
WHERE keq(l.last_code, r.last_code) AND keq(l.first_code, r.first_code) AND l.hicn = r.hicn
  AND NOT (getvariable('guarded') AND blank(l.hicn))
UNION
SELECT DISTINCT l.link_id, l.match_id, 'zip', l.zip
FROM l JOIN r ON r.link_id = l.link_id AND r.match_id = l.match_id
WHERE keq(l.last_code, r.last_code) AND keq(l.first_code, r.first_code) AND keq(l.dob, r.dob)
  AND keq(l.gender, r.gender) AND keq(l.zip, r.zip);

CREATE OR REPLACE TABLE v_pass1 AS
SELECT * FROM exact_rules('v_pairs', 'v_coded', 'v_coded', 'v_coded', true);

-- Summarised value: NULL if any value is NULL, else the greatest.
CREATE OR REPLACE MACRO summary(x) AS (CASE WHEN count(x) = count(*) THEN max(x) END);

CREATE OR REPLACE MACRO exact_report(evidence_set) AS TABLE
WITH s AS (SELECT link_id, match_id, reason, summary(attr) AS attr FROM query_table(evidence_set) GROUP BY ALL)
SELECT s.link_id, s.match_id,
       max(attr) FILTER (WHERE reason = 'ssn') AS ssn, max(attr) FILTER (WHERE reason = 'phone') AS phone,
       max(attr) FILTER (WHERE reason = 'email') AS email,
       max(attr) FILTER (WHERE reason = 'subscriber') AS subscriber,
       max(attr) FILTER (WHERE reason = 'hicn') AS hicn, max(attr) FILTER (WHERE reason = 'zip') AS zip,
       any_value(p.p1_tenant_id) AS p1_tenant_id, any_value(p.p2_tenant_id) AS p2_tenant_id,
       any_value(p.p1_member_sk) AS p1_member_sk, any_value(p.p2_member_sk) AS p2_member_sk
FROM s JOIN v_pairs p USING (link_id, match_id)
GROUP BY s.link_id, s.match_id;

CREATE OR REPLACE TABLE v_report1 AS SELECT * FROM exact_report('v_pass1');

CREATE OR REPLACE TABLE v_expanded AS
SELECT * FROM v_coded
UNION
SELECT r.p1_tenant_id, r.p1_member_sk, v.last_name, v.first_name, v.dob, v.gender, v.subscriber_sk, v.ssn,
       v.master_id, v.email, v.phone, v.zip, v.hicn, v.last_code, v.first_code
FROM v_report1 r JOIN v_coded v ON v.tenant_id = r.p2_tenant_id AND v.member_sk = r.p2_member_sk;

CREATE OR REPLACE TABLE v_pairs2 AS
SELECT * FROM v_pairs p WHERE NOT EXISTS
  (SELECT 1 FROM v_pass1 e WHERE e.link_id = p.link_id AND e.match_id = p.match_id);

CREATE OR REPLACE TABLE v_coded_phone2 AS
SELECT * FROM v_coded WHERE NOT getvariable('guarded')
UNION ALL SELECT * FROM v_expanded WHERE getvariable('guarded');

CREATE OR REPLACE TABLE v_pass2 AS
SELECT * FROM exact_rules('v_pairs2', 'v_expanded', 'v_expanded', 'v_coded_phone2', getvariable('guarded'));

CREATE OR REPLACE TABLE v_report2 AS SELECT * FROM exact_report('v_pass2');

CREATE OR REPLACE TABLE v_remaining AS
SELECT * FROM v_pairs p WHERE NOT EXISTS
  (SELECT 1 FROM v_pass1 e WHERE e.link_id = p.link_id AND e.match_id = p.match_id)
  AND NOT EXISTS (SELECT 1 FROM v_pass2 e WHERE e.link_id = p.link_id AND e.match_id = p.match_id);

CREATE OR REPLACE TABLE v_claim_counts AS
SELECT c.tenant_id, c.member_sk, left(p.npi, 10) AS npi, count(*) AS claim_lines
FROM claim c
JOIN claim_line l ON l.source_id = c.source_id AND l.claim_sk = c.claim_sk
JOIN provider p ON p.source_id = c.source_id AND p.provider_sk = c.provider_sk
WHERE live(c.source_id) AND l.encounter_id IS NOT NULL
  AND CAST(c.service_date AS TIMESTAMP) > TIMESTAMP '2026-10-01 12:00:00' - INTERVAL 1 YEAR
GROUP BY ALL;

CREATE OR REPLACE TABLE v_demo AS
SELECT DISTINCT tenant_id, member_sk, last_code, first_code, dob FROM v_coded;

CREATE OR REPLACE TABLE v_claim_facts AS
SELECT c.tenant_id, c.member_sk, c.npi, c.claim_lines, d.last_code, d.first_code, d.dob
FROM v_claim_counts c JOIN v_demo d USING (tenant_id, member_sk);

CREATE OR REPLACE TABLE v_no_activity AS
SELECT * FROM v_remaining p
WHERE NOT EXISTS (SELECT 1 FROM v_claim_facts f WHERE f.tenant_id = p.p1_tenant_id AND f.member_sk = p.p1_member_sk)
  AND NOT EXISTS (SELECT 1 FROM v_claim_facts f WHERE f.tenant_id = p.p2_tenant_id AND f.member_sk = p.p2_member_sk);

CREATE OR REPLACE TABLE v_active AS
SELECT * FROM v_remaining p WHERE NOT EXISTS
  (SELECT 1 FROM v_no_activity n WHERE n.link_id = p.link_id AND n.match_id = p.match_id);

CREATE OR REPLACE MACRO npi_ok(n) AS (n IS NOT NULL AND NOT (getvariable('guarded') AND blank(n)));

CREATE OR REPLACE TABLE v_claims AS
SELECT DISTINCT p.link_id, p.match_id, 'claim_npi' AS reason, a.npi AS attr
FROM v_active p
JOIN v_claim_facts a ON a.tenant_id = p.p1_tenant_id AND a.member_sk = p.p1_member_sk
JOIN v_claim_facts b ON b.tenant_id = p.p2_tenant_id AND b.member_sk = p.p2_member_sk
WHERE a.claim_lines >= 2 AND b.claim_lines >= 2 AND npi_ok(a.npi) AND a.npi = b.npi
  AND keq(a.last_code, b.last_code) AND keq(a.first_code, b.first_code) AND keq(a.dob, b.dob);

CREATE OR REPLACE TABLE v_after_claims AS
SELECT * FROM v_active p WHERE NOT EXISTS
  (SELECT 1 FROM v_claims e WHERE e.link_id = p.link_id AND e.match_id = p.match_id);

CREATE OR REPLACE TABLE v_pcp AS
SELECT DISTINCT mp.tenant_id, mp.member_sk, left(pr.npi, 10) AS npi
FROM member_provider mp
JOIN provider pr ON pr.source_id = mp.source_id AND pr.provider_sk = mp.provider_sk
WHERE live(mp.source_id) AND pr.provider_id IS NOT NULL AND NOT (pr.provider_id ILIKE 'dmy%');

CREATE OR REPLACE TABLE v_pcp_facts AS
SELECT p.*, d.last_code, d.first_code, d.dob FROM v_pcp p JOIN v_demo d USING (tenant_id, member_sk);

CREATE OR REPLACE TABLE v_pcp_left AS
SELECT tenant_id, member_sk, npi, last_code, first_code, dob FROM v_claim_facts WHERE NOT getvariable('pcp_left_pcp')
UNION ALL
SELECT tenant_id, member_sk, npi, last_code, first_code, dob FROM v_pcp_facts WHERE getvariable('pcp_left_pcp');

CREATE OR REPLACE TABLE v_pcp_match AS
SELECT DISTINCT p.link_id, p.match_id, 'pcp_npi' AS reason, a.npi AS attr
FROM v_after_claims p
JOIN v_pcp_left a ON a.tenant_id = p.p1_tenant_id AND a.member_sk = p.p1_member_sk
JOIN v_pcp_facts b ON b.tenant_id = p.p2_tenant_id AND b.member_sk = p.p2_member_sk
WHERE npi_ok(a.npi) AND npi_ok(b.npi) AND a.npi = b.npi
  AND keq(a.last_code, b.last_code) AND keq(a.first_code, b.first_code) AND keq(a.dob, b.dob);

CREATE OR REPLACE TABLE v_retire_input AS
SELECT * FROM v_after_claims p WHERE NOT (getvariable('guarded') AND EXISTS
  (SELECT 1 FROM v_pcp_match e WHERE e.link_id = p.link_id AND e.match_id = p.match_id));

CREATE OR REPLACE TABLE v_delete AS
SELECT * FROM v_retire_input
WHERE CASE WHEN getvariable('retired_both') THEN p1_tenant_id = '1' AND p2_tenant_id = '1'
           ELSE p1_tenant_id = '1' OR p2_tenant_id = '1' END;

CREATE OR REPLACE TABLE v_medicare_input AS
SELECT * FROM v_retire_input p WHERE NOT EXISTS
  (SELECT 1 FROM v_delete d WHERE d.link_id = p.link_id AND d.match_id = p.match_id);

CREATE OR REPLACE TABLE v_medicare_members AS
SELECT tenant_id, member_sk, count(*) AS spans FROM coverage
WHERE live(source_id) AND deleted_ind = 'N' AND lob_id = 1
  AND CAST(eff_date AS TIMESTAMP) <= TIMESTAMP '2026-10-01 12:00:00'
  AND TIMESTAMP '2026-10-01 12:00:00' <= CAST(term_date AS TIMESTAMP)
GROUP BY ALL;

CREATE OR REPLACE TABLE v_medicare AS
SELECT DISTINCT p.link_id, p.match_id, 'dup_medicare' AS reason,
       'Multiple Medicare Active Plan Records' AS attr
FROM v_medicare_input p
JOIN v_medicare_members m1 ON m1.tenant_id = p.p1_tenant_id AND m1.member_sk = p.p1_member_sk
JOIN v_medicare_members m2 ON m2.tenant_id = p.p2_tenant_id AND m2.member_sk = p.p2_member_sk
JOIN v_demo a ON a.tenant_id = p.p1_tenant_id AND a.member_sk = p.p1_member_sk
JOIN v_demo b ON b.tenant_id = p.p2_tenant_id AND b.member_sk = p.p2_member_sk
WHERE keq(a.last_code, b.last_code) AND keq(a.first_code, b.first_code)
  AND NOT (getvariable('medicare_cross') AND p.p1_tenant_id = p.p2_tenant_id);

CREATE OR REPLACE TABLE v_primary_spans AS
SELECT tenant_id, member_sk, eff_date, term_date FROM coverage
WHERE live(source_id) AND deleted_ind = 'N' AND primary_ind = 'Y'
  AND CAST(eff_date AS TIMESTAMP) <= TIMESTAMP '2026-10-01 12:00:00'
  AND TIMESTAMP '2026-10-01 12:00:00' <= CAST(term_date AS TIMESTAMP);

CREATE OR REPLACE TABLE v_coverage_input AS
SELECT * FROM v_medicare_input p WHERE NOT EXISTS
  (SELECT 1 FROM v_medicare e WHERE e.link_id = p.link_id AND e.match_id = p.match_id);

CREATE OR REPLACE TABLE v_coverage AS
SELECT DISTINCT p.link_id, p.match_id, 'dup_coverage' AS reason, 'DUP COVERAGE Same Client' AS attr
FROM v_coverage_input p
WHERE p.p1_tenant_id = p.p2_tenant_id
  AND EXISTS (SELECT 1 FROM v_primary_spans s WHERE s.tenant_id = p.p1_tenant_id AND s.member_sk = p.p1_member_sk)
  AND EXISTS (SELECT 1 FROM v_primary_spans s WHERE s.tenant_id = p.p2_tenant_id AND s.member_sk = p.p2_member_sk);

CREATE OR REPLACE TABLE v_unresolved AS
SELECT * FROM v_coverage_input p
WHERE NOT EXISTS (SELECT 1 FROM v_coverage e WHERE e.link_id = p.link_id AND e.match_id = p.match_id)
  AND NOT EXISTS (SELECT 1 FROM v_pcp_match e WHERE e.link_id = p.link_id AND e.match_id = p.match_id);

CREATE OR REPLACE TABLE v_rx AS
SELECT DISTINCT r.tenant_id, r.member_sk, coalesce(left(pr.npi, 10), '') AS npi
FROM rx_claim r
JOIN provider pr ON pr.source_id = r.source_id AND pr.prescriber_id = r.prescriber_id
WHERE live(r.source_id) AND pr.provider_id IS NOT NULL AND NOT (pr.provider_id ILIKE 'dmy%');

CREATE OR REPLACE TABLE v_rx_match AS
SELECT DISTINCT p.link_id, p.match_id, 'rx_npi' AS reason, a.npi AS attr
FROM v_unresolved p
JOIN v_rx a ON a.tenant_id = p.p1_tenant_id AND a.member_sk = p.p1_member_sk
JOIN v_rx b ON b.tenant_id = p.p2_tenant_id AND b.member_sk = p.p2_member_sk
WHERE a.npi = b.npi AND NOT ((getvariable('guarded') OR getvariable('rx_no_blank')) AND blank(a.npi));

CREATE OR REPLACE MACRO single_report(evidence_set) AS TABLE
SELECT e.link_id, e.match_id, max(e.attr) AS attr, any_value(p.p1_tenant_id) AS p1_tenant_id,
       any_value(p.p2_tenant_id) AS p2_tenant_id, any_value(p.p1_member_sk) AS p1_member_sk,
       any_value(p.p2_member_sk) AS p2_member_sk
FROM query_table(evidence_set) e JOIN v_pairs p USING (link_id, match_id)
GROUP BY e.link_id, e.match_id;

CREATE OR REPLACE TABLE v_merge AS
SELECT link_id, match_id, ssn, phone, email, subscriber, hicn, zip, NULL::VARCHAR AS claim_npi,
       NULL::VARCHAR AS pcp_npi, p1_tenant_id, p2_tenant_id, p1_member_sk, p2_member_sk FROM v_report1
UNION ALL
SELECT link_id, match_id, ssn, phone, email, subscriber, hicn, zip, NULL, NULL,
       p1_tenant_id, p2_tenant_id, p1_member_sk, p2_member_sk FROM v_report2
UNION ALL
SELECT link_id, match_id, NULL, NULL, NULL, NULL, NULL, NULL, attr, NULL,
       p1_tenant_id, p2_tenant_id, p1_member_sk, p2_member_sk FROM single_report('v_claims')
UNION ALL
SELECT link_id, match_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, attr,
       p1_tenant_id, p2_tenant_id, p1_member_sk, p2_member_sk FROM single_report('v_pcp_match');

CREATE OR REPLACE TABLE v_ignore AS
SELECT link_id, match_id, attr AS dup_coverage, NULL::VARCHAR AS dup_medicare,
       p1_tenant_id, p2_tenant_id, p1_member_sk, p2_member_sk FROM single_report('v_coverage')
UNION ALL
SELECT link_id, match_id, NULL, attr, p1_tenant_id, p2_tenant_id, p1_member_sk, p2_member_sk
FROM single_report('v_medicare');

CREATE OR REPLACE TABLE v_rx_report AS
SELECT link_id, match_id, attr AS rx_npi, p1_tenant_id, p2_tenant_id, p1_member_sk, p2_member_sk
FROM single_report('v_rx_match');

CREATE OR REPLACE TABLE v_outcomes AS
SELECT link_id, match_id, 'merge' AS outcome FROM v_merge
UNION ALL SELECT link_id, match_id, 'ignore' FROM v_ignore
UNION ALL SELECT link_id, match_id, 'delete' FROM v_delete
UNION ALL SELECT link_id, match_id, 'no_activity' FROM v_no_activity
UNION ALL SELECT link_id, match_id, 'unresolved' FROM v_unresolved;

CREATE OR REPLACE TABLE v_evidence_all AS
SELECT DISTINCT * FROM (
  SELECT link_id, match_id, 'pass1' AS stage, reason, attr FROM v_pass1
  UNION ALL SELECT link_id, match_id, 'pass2', reason, attr FROM v_pass2
  UNION ALL SELECT link_id, match_id, 'claims', reason, attr FROM v_claims
  UNION ALL SELECT link_id, match_id, 'pcp', reason, attr FROM v_pcp_match
  UNION ALL SELECT link_id, match_id, 'medicare', reason, attr FROM v_medicare
  UNION ALL SELECT link_id, match_id, 'coverage', reason, attr FROM v_coverage
  UNION ALL SELECT link_id, match_id, 'rx', reason, attr FROM v_rx_match);

CREATE OR REPLACE TABLE v_merge_reason_counts AS
SELECT stage, reason, count(DISTINCT (link_id, match_id)) AS pairs FROM (
  SELECT link_id, match_id, 'pass1' AS stage, reason FROM v_pass1
  UNION ALL SELECT link_id, match_id, 'pass2', reason FROM v_pass2
  UNION ALL SELECT link_id, match_id, 'claims', reason FROM v_claims
  UNION ALL SELECT link_id, match_id, 'pcp', reason FROM v_pcp_match)
GROUP BY ALL;

CREATE OR REPLACE TABLE v_decision_summary AS
SELECT o.outcome, p.p1_tenant_id, p.p2_tenant_id, count(DISTINCT (o.link_id, o.match_id)) AS pairs
FROM v_outcomes o JOIN v_pairs p USING (link_id, match_id)
GROUP BY ALL;

-- Audits: ordered pairs of projected variants in one block with different master ids.
CREATE OR REPLACE TABLE v_audit_phone_rows AS
SELECT DISTINCT tenant_id, member_sk, master_id, last_code, first_code, dob, gender, phone, zip FROM v_coded;

CREATE OR REPLACE TABLE v_audit_phone AS
SELECT x.last_code, x.first_code, x.dob, x.gender, x.phone,
       x.tenant_id AS tenant_id_x, x.member_sk AS member_sk_x, x.master_id AS master_id_x, x.zip AS zip_x,
       y.tenant_id AS tenant_id_y, y.member_sk AS member_sk_y, y.master_id AS master_id_y, y.zip AS zip_y
FROM v_audit_phone_rows x JOIN v_audit_phone_rows y
  ON keq(x.last_code, y.last_code) AND keq(x.first_code, y.first_code) AND keq(x.dob, y.dob)
 AND keq(x.gender, y.gender) AND x.phone = y.phone
WHERE x.zip IS NOT NULL AND y.zip IS NOT NULL AND x.master_id <> y.master_id
  AND NOT (getvariable('guarded') AND blank(x.phone))
  AND (NOT getvariable('guarded') OR x.tenant_id < y.tenant_id
       OR (x.tenant_id = y.tenant_id AND x.member_sk < y.member_sk))
  AND NOT EXISTS (SELECT 1 FROM v_pairs p
                  WHERE (p.p1_tenant_id = x.tenant_id AND p.p1_member_sk = x.member_sk
                         AND p.p2_tenant_id = y.tenant_id AND p.p2_member_sk = y.member_sk)
                     OR (getvariable('guarded') AND p.p2_tenant_id = x.tenant_id AND p.p2_member_sk = x.member_sk
                         AND p.p1_tenant_id = y.tenant_id AND p.p1_member_sk = y.member_sk));

CREATE OR REPLACE TABLE v_audit_ssn_rows AS
SELECT DISTINCT tenant_id, member_sk, master_id, last_code, first_code, dob, gender, ssn FROM v_coded;

CREATE OR REPLACE TABLE v_audit_ssn AS
SELECT x.last_code, x.first_code, x.dob, x.gender, x.ssn,
       x.tenant_id AS tenant_id_x, x.member_sk AS member_sk_x, x.master_id AS master_id_x,
       y.tenant_id AS tenant_id_y, y.member_sk AS member_sk_y, y.master_id AS master_id_y
FROM v_audit_ssn_rows x JOIN v_audit_ssn_rows y
  ON keq(x.last_code, y.last_code) AND keq(x.first_code, y.first_code) AND keq(x.dob, y.dob)
 AND keq(x.gender, y.gender) AND x.ssn = y.ssn
WHERE x.master_id <> y.master_id
  AND NOT (getvariable('guarded') AND blank(x.ssn))
  AND (NOT getvariable('guarded') OR x.tenant_id < y.tenant_id
       OR (x.tenant_id = y.tenant_id AND x.member_sk < y.member_sk))
  AND NOT EXISTS (SELECT 1 FROM v_pairs p
                  WHERE (p.p1_tenant_id = x.tenant_id AND p.p1_member_sk = x.member_sk
                         AND p.p2_tenant_id = y.tenant_id AND p.p2_member_sk = y.member_sk)
                     OR (getvariable('guarded') AND p.p2_tenant_id = x.tenant_id AND p.p2_member_sk = x.member_sk
                         AND p.p1_tenant_id = y.tenant_id AND p.p1_member_sk = y.member_sk));

CREATE OR REPLACE TABLE v_missed AS
SELECT tenant_id_x, member_sk_x, tenant_id_y, member_sk_y, bool_or(audit = 'phone') AS by_phone,
       bool_or(audit = 'ssn') AS by_ssn, count(*) AS hits
FROM (SELECT tenant_id_x, member_sk_x, tenant_id_y, member_sk_y, 'phone' AS audit FROM v_audit_phone
      UNION ALL SELECT tenant_id_x, member_sk_x, tenant_id_y, member_sk_y, 'ssn' FROM v_audit_ssn)
GROUP BY ALL;

-- Groups of members linked by merge rows, by reachability.
CREATE OR REPLACE TABLE v_merge_groups AS
WITH RECURSIVE edges AS (
  SELECT p1_tenant_id AS ta, p1_member_sk AS ma, p2_tenant_id AS tb, p2_member_sk AS mb FROM v_merge
  UNION SELECT p2_tenant_id, p2_member_sk, p1_tenant_id, p1_member_sk FROM v_merge),
reach(ts, ms, tn, mn) AS (
  SELECT DISTINCT ta, ma, ta, ma FROM edges
  UNION SELECT r.ts, r.ms, e.tb, e.mb FROM reach r JOIN edges e ON e.ta = r.tn AND e.ma = r.mn),
best AS (SELECT ts AS tenant_id, ms AS member_sk, min((tn, mn)) AS g, count(DISTINCT (tn, mn)) AS n
         FROM reach GROUP BY ALL)
SELECT tenant_id, member_sk, g[1] AS group_tenant_id, g[2] AS group_member_sk, n AS group_size FROM best;

-- Pairs that more than one list claims.
CREATE OR REPLACE TABLE v_conflicts AS
SELECT o.link_id, o.match_id, string_agg(DISTINCT o.outcome, ',' ORDER BY o.outcome) AS outcomes,
       any_value(p.p1_tenant_id) AS p1_tenant_id, any_value(p.p2_tenant_id) AS p2_tenant_id,
       any_value(p.p1_member_sk) AS p1_member_sk, any_value(p.p2_member_sk) AS p2_member_sk
FROM v_outcomes o JOIN v_pairs p USING (link_id, match_id)
GROUP BY o.link_id, o.match_id
HAVING count(DISTINCT o.outcome) > 1;

-- Merge groups whose members carry several master ids.
CREATE OR REPLACE TABLE v_group_masters AS
SELECT g.group_tenant_id, g.group_member_sk, g.group_size, count(DISTINCT v.master_id) AS master_ids,
       min(v.master_id) AS first_master_id
FROM v_merge_groups g JOIN v_coded v USING (tenant_id, member_sk)
WHERE v.master_id IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT v.master_id) > 1;
