-- Distinct member and primary-care NPI, placeholder providers left out.
SELECT DISTINCT mp.tenant_id, mp.member_sk, left(pr.npi, 10) AS npi
FROM member_provider mp
JOIN provider pr ON pr.source_id = mp.source_id AND pr.provider_sk = mp.provider_sk
WHERE mp.source_id LIKE '%\_ODS' ESCAPE '\'
  AND pr.provider_id IS NOT NULL AND NOT (pr.provider_id ILIKE 'dmy%')
