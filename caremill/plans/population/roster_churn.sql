WITH listed AS (
    SELECT period, member_id, coalesce(site_code, 'UNKNOWN') AS site FROM {{current_listings}}
), paired AS (
    SELECT period, a.site AS here, b.site AS earlier
    FROM listed a
    FULL JOIN (SELECT * REPLACE ((period + INTERVAL 1 MONTH)::DATE AS period) FROM listed) b USING (period, member_id)
), moves AS (
    SELECT period, here AS site_code,
           CASE WHEN earlier IS NULL THEN 'joined' WHEN earlier = here THEN 'stayed' ELSE 'in' END AS move
    FROM paired WHERE here IS NOT NULL
    UNION ALL
    SELECT period, earlier, if(here IS NULL, 'departed', 'out')
    FROM paired WHERE earlier IS NOT NULL AND here IS DISTINCT FROM earlier
)
SELECT period, site_code, count(*) FILTER (move = 'joined') AS joined, count(*) FILTER (move = 'stayed') AS stayed,
       count(*) FILTER (move = 'in') AS moved_in, count(*) FILTER (move = 'out') AS moved_out,
       count(*) FILTER (move = 'departed') AS departed
FROM moves
WHERE period IN (SELECT period FROM members INTERSECT SELECT (period + INTERVAL 1 MONTH)::DATE FROM members)
GROUP BY ALL
