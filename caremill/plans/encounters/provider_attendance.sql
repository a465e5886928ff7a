SELECT period, coalesce(site_code, 'ALL') AS site_code, provider_id, provider_name, count(service_code) AS attended
FROM {{classified_encounters}}
WHERE ts IS NOT NULL AND provider_id IS NOT NULL AND provider_name IS NOT NULL AND is_main IS NOT NULL
GROUP BY period, provider_id, provider_name, ROLLUP (site_code)
