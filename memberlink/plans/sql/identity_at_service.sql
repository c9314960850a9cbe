-- Every claim with its member's identity as archived by the service date, and whether a later one differs.
WITH versions AS (
    SELECT *, CAST(archived_at AS DATE) AS known_since
    FROM member_archive
    WHERE source_id LIKE '%\_ODS' ESCAPE '\'
), days AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, member_sk, known_since
        ORDER BY archived_at DESC, last_name DESC NULLS LAST, first_name DESC NULLS LAST, dob DESC NULLS LAST,
                 gender DESC NULLS LAST, ssn DESC NULLS LAST) = 1
), latest AS (
    SELECT * FROM days
    QUALIFY row_number() OVER (PARTITION BY tenant_id, member_sk ORDER BY known_since DESC) = 1
), claims AS (
    SELECT DISTINCT claim_sk, tenant_id, member_sk, service_date
    FROM claim
    WHERE source_id LIKE '%\_ODS' ESCAPE '\'
)
SELECT c.claim_sk, c.tenant_id, c.member_sk, c.service_date, d.known_since, d.last_name, d.first_name, d.dob, d.gender, d.ssn,
       CASE WHEN d.known_since IS NOT NULL THEN
           d.last_name IS DISTINCT FROM l.last_name OR d.first_name IS DISTINCT FROM l.first_name OR d.dob IS DISTINCT FROM l.dob
           OR d.gender IS DISTINCT FROM l.gender OR d.ssn IS DISTINCT FROM l.ssn END AS outdated
FROM claims c
ASOF LEFT JOIN days d ON c.tenant_id = d.tenant_id AND c.member_sk = d.member_sk AND c.service_date >= d.known_since
LEFT JOIN latest l ON c.tenant_id = l.tenant_id AND c.member_sk = l.member_sk
