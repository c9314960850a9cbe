-- Undeleted primary spans containing 2026-10-01 12:00, one row per stored span.
SELECT tenant_id, member_sk, eff_date, term_date
FROM coverage
WHERE source_id LIKE '%\_ODS' ESCAPE '\' AND deleted_ind = 'N' AND primary_ind = 'Y'
  AND CAST(eff_date AS TIMESTAMP) <= TIMESTAMP '2026-10-01 12:00:00'
  AND TIMESTAMP '2026-10-01 12:00:00' <= CAST(term_date AS TIMESTAMP)
