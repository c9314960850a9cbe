-- Queue rows with both persons' demographics; side 1 is the linked person.
SELECT c.link_id, c.match_id,
       a.tenant_id AS p1_tenant_id, a.person_id AS p1_person_id, a.last_name AS p1_last_name,
       a.first_name AS p1_first_name, left(a.zip, 5) AS p1_zip, a.phone AS p1_phone, a.email AS p1_email,
       a.last_code AS p1_last_code, a.first_code AS p1_first_code, a.dob AS p1_dob, a.ssn AS p1_ssn,
       a.member_sk AS p1_member_sk, a.gender AS p1_gender,
       b.tenant_id AS p2_tenant_id, b.person_id AS p2_person_id, b.last_name AS p2_last_name,
       b.first_name AS p2_first_name, left(b.zip, 5) AS p2_zip, b.phone AS p2_phone, b.email AS p2_email,
       b.last_code AS p2_last_code, b.first_code AS p2_first_code, b.dob AS p2_dob, b.ssn AS p2_ssn,
       b.member_sk AS p2_member_sk, b.gender AS p2_gender
FROM candidate_pair c
JOIN person a ON a.person_id = c.linked_person_id
JOIN person b ON b.person_id = c.matched_person_id
