SELECT period, site_code,
       CASE service_code WHEN '50110' THEN 'Consulta General' WHEN '50114' THEN 'Consulta Prioritaria'
            ELSE 'Consulta Especialidades Basicas' END AS consultation,
       coalesce(age_band, 'unknown') AS age_band, count(*) FILTER (sex = 'F') AS female,
       count(*) FILTER (sex = 'M') AS male, count(*) FILTER (sex IS NULL OR sex NOT IN ('F', 'M')) AS other_sex
FROM {{classified_encounters}}
WHERE ts IS NOT NULL AND is_main IS NOT NULL
  AND service_code IN ('50110', '50114', '50120', '50130', '50140', '50150', '50190', '50380')
GROUP BY ALL
