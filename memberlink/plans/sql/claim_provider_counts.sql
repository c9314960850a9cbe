-- Lines with an encounter per member and 10-character NPI, service after 2025-10-01 12:00.
SELECT c.tenant_id, c.member_sk, left(p.npi, 10) AS npi, count(*) AS claim_lines
FROM claim c
JOIN claim_line l ON l.source_id = c.source_id AND l.claim_sk = c.claim_sk
JOIN provider p ON p.source_id = c.source_id AND p.provider_sk = c.provider_sk
WHERE c.source_id LIKE '%\_ODS' ESCAPE '\' AND l.encounter_id IS NOT NULL
  AND CAST(c.service_date AS TIMESTAMP) > TIMESTAMP '2026-10-01 12:00:00' - INTERVAL 1 YEAR
GROUP BY c.tenant_id, c.member_sk, left(p.npi, 10)
