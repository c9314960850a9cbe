-- Archive rows of every source whose name ends in _ODS, repeated rows kept.
SELECT source_id, tenant_id, member_sk, last_name, first_name, dob, gender, ssn, archived_at
FROM member_archive
WHERE source_id LIKE '%\_ODS' ESCAPE '\'
