-- The true values of what approx_members_served estimates.
SELECT coalesce(span, 'ALL') AS span, coalesce(site_code, 'ALL') AS site_code, count(*) AS services,
       count(DISTINCT member_id) AS members_served
FROM (SELECT *, strftime(ts, '%Y-%m') AS span FROM encounters)
WHERE ts IS NOT NULL AND site_code IN (SELECT site_code FROM sites)
  AND member_id NOT IN ('', '0', '00', '000', 'noencontrado', 'Noencontrado')
GROUP BY CUBE (span, site_code)
HAVING count(*) > 0
