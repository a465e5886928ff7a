WITH RECURSIVE records AS (FROM {{roster_records}}), links AS (
    SELECT member_id AS a, policy_holder_id AS b FROM records UNION SELECT policy_holder_id, member_id FROM records
), reached AS (
    SELECT DISTINCT a AS member_id, a AS other FROM links WHERE a IS NOT NULL
    UNION
    SELECT member_id, b FROM reached JOIN links ON other = a WHERE b IS NOT NULL
)
SELECT member_id, min(other) AS household_id, count(*) AS household_size FROM reached GROUP BY member_id
