-- Queued pairs with a shared non-blank SSN among the two members' variants.
WITH history AS (
  SELECT DISTINCT source_id, tenant_id, member_sk, ssn
  FROM member_archive WHERE source_id LIKE '%\_ODS' ESCAPE '\'),
variant AS (
  SELECT DISTINCT h.tenant_id, h.member_sk, h.ssn
  FROM history h JOIN member_master m ON m.source_id = h.source_id AND m.member_sk = h.member_sk),
pair AS (
  SELECT c.link_id, c.match_id, a.tenant_id AS t1, a.member_sk AS m1, b.tenant_id AS t2, b.member_sk AS m2
  FROM candidate_pair c
  JOIN person a ON a.person_id = c.linked_person_id
  JOIN person b ON b.person_id = c.matched_person_id)
SELECT DISTINCT p.link_id, p.match_id, 'ssn' AS reason, x.ssn AS attr
FROM pair p
JOIN variant x ON x.tenant_id = p.t1 AND x.member_sk = p.m1
JOIN variant y ON y.tenant_id = p.t2 AND y.member_sk = p.m2
WHERE x.ssn = y.ssn AND trim(x.ssn, ' ' || chr(9) || chr(13) || chr(10)) <> ''
