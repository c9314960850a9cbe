-- Coverage rows stored by the CEDAR_ODS source, exactly as stored.
SELECT source_id, tenant_id, member_sk, eff_date, term_date, deleted_ind, lob_id, primary_ind
FROM coverage
WHERE source_id = 'CEDAR_ODS'
