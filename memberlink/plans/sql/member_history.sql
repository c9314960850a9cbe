-- Distinct identity versions per member of the live sources, archive time dropped.
SELECT DISTINCT source_id, tenant_id, member_sk, last_name, first_name, dob, gender, ssn
FROM member_archive
WHERE source_id LIKE '%\_ODS' ESCAPE '\'
