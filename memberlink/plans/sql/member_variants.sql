-- History joined to master, address and Medicare-number rows of the same source.
WITH history AS (
  SELECT DISTINCT source_id, tenant_id, member_sk, last_name, first_name, dob, gender, ssn
  FROM member_archive WHERE source_id LIKE '%\_ODS' ESCAPE '\')
SELECT DISTINCT h.tenant_id, h.member_sk, h.last_name, h.first_name, h.dob, h.gender, m.subscriber_sk,
       h.ssn, m.master_id, rtrim(a.email, ' ') AS email, a.phone, left(a.zip, 5) AS zip, x.hicn
FROM history h
JOIN member_master m ON m.source_id = h.source_id AND m.member_sk = h.member_sk
LEFT JOIN member_address a ON a.source_id = h.source_id AND a.member_sk = h.member_sk
LEFT JOIN member_hicn x ON x.source_id = h.source_id AND x.member_sk = h.member_sk
