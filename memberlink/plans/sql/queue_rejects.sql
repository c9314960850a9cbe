-- Queue rows that lose a side's person, with the first problem found.
SELECT c.link_id, c.match_id, c.linked_person_id, c.matched_person_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM person p WHERE p.person_id = c.linked_person_id) THEN 'linked_missing'
            WHEN c.matched_person_id IS NULL THEN 'matched_null'
            ELSE 'matched_missing' END AS problem
FROM candidate_pair c
WHERE NOT EXISTS (SELECT 1 FROM person p WHERE p.person_id = c.linked_person_id)
   OR NOT EXISTS (SELECT 1 FROM person p WHERE p.person_id = c.matched_person_id)
