SELECT DATE '2024-06-15' AS period, coalesce(site_code, 'ALL') AS site_code, count(*) AS visits,
       count(*) FILTER (service_code IN ('70100', '7000075')) AS intakes, visits / nullif(intakes, 0) AS ratio
FROM encounters
WHERE site_code IN (SELECT site_code FROM sites) AND service_code IN ('70100', '7000075', '70101', '7000076')
  AND ts >= '2023-10-01' AND ts < '2024-07-01'
GROUP BY ROLLUP (site_code)
