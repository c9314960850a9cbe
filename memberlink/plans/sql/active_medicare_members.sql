-- Undeleted line-of-business-1 spans containing 2026-10-01 12:00, counted per member.
SELECT tenant_id, member_sk, count(*) AS spans
FROM coverage
WHERE source_id LIKE '%\_ODS' ESCAPE '\' AND deleted_ind = 'N' AND lob_id = 1
  AND CAST(eff_date AS TIMESTAMP) <= TIMESTAMP '2026-10-01 12:00:00'
  AND TIMESTAMP '2026-10-01 12:00:00' <= CAST(term_date AS TIMESTAMP)
GROUP BY tenant_id, member_sk
