-- The adults of June 2024 per main site, and at all of them.
SELECT coalesce(site_code, 'ALL') AS site_code, count(*) AS adults
FROM {{main_listings}}
WHERE period = '2024-06-15' AND years >= 18
GROUP BY ROLLUP (site_code)
