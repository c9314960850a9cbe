-- Distinct member and prescriber NPI from pharmacy fills; a missing NPI is ''.
SELECT DISTINCT r.tenant_id, r.member_sk, coalesce(left(pr.npi, 10), '') AS npi
FROM rx_claim r
JOIN provider pr ON pr.source_id = r.source_id AND pr.prescriber_id = r.prescriber_id
WHERE r.source_id LIKE '%\_ODS' ESCAPE '\'
  AND pr.provider_id IS NOT NULL AND NOT (pr.provider_id ILIKE 'dmy%')
