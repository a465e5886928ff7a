SELECT period, site_code,
       (row_number() OVER (PARTITION BY period, site_code ORDER BY visits DESC, diagnosis))::INTEGER AS place,
       diagnosis,
       (SELECT min(caption) FROM code_lists WHERE list_name = 'icd10' AND code = diagnosis) AS diagnosis_name,
       visits, patients, visits / sum(visits) OVER (PARTITION BY period, site_code) AS share
FROM (
    SELECT period, site_code, diagnosis, count(*) AS visits, count(DISTINCT member_id) AS patients
    FROM {{classified_encounters}}
    WHERE ts IS NOT NULL AND is_main AND service_code IN ('50110', '7000026', '3000056', '50114')
      AND diagnosis NOT IN ('', 'nul')
    GROUP BY ALL
)
QUALIFY place <= 10
