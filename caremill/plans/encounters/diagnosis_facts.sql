SELECT encounter_id, period, site_code, member_id, sex, coalesce(age, 0) AS age_years, provider_id, provider_name,
       state AS provider_state,
       if(service_code IN ('50110', '7000026'), 'CONSULTA MEDICINA GENERAL', 'CONSULTA NO PROGRAMADA') AS visit_class,
       diagnosis, caption AS diagnosis_name
FROM {{classified_encounters}}
LEFT JOIN {{latest_staff}} USING (provider_id)
LEFT JOIN code_lists ON list_name = 'icd10' AND code = diagnosis
WHERE is_main AND period = open_period AND service_code IN ('50110', '7000026', '3000056', '50114')
