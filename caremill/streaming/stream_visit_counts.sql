SELECT period, site_code, visit_class, count(*) AS visits, max(loaded_at) AS last_loaded_at
FROM {{classified_encounters}}
WHERE ts IS NOT NULL AND is_main IS NOT NULL
GROUP BY ALL
