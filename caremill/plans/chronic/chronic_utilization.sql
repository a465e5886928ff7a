SELECT period, coalesce(site_code, 'ALL') AS site_code, coalesce(folded, '') AS provider_name,
       count(*) FILTER (service_code IN ('70202', '70302', '8903056')) AS nurse_visits,
       count(*) FILTER (service_code IN ('70200', '70201', '70300', '70301', '3000052', '3000054', '8902031',
           '8903018'))
           AS doctor_visits,
       count(member_id) AS all_visits
FROM (SELECT *, translate(provider_name, 'ÁÉÍÓÚÑ', 'AEIOUN') AS folded FROM {{classified_encounters}})
WHERE ts >= '2023-06-01' AND is_main IS NOT NULL AND folded IS NOT NULL
  AND service_code IN (SELECT code FROM code_lists WHERE list_name IN ('diabetes_visit', 'hypertension_visit'))
GROUP BY GROUPING SETS ((period, site_code, folded), (period))
