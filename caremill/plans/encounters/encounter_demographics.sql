WITH banded AS (
    SELECT period, site_code, sex,
           CASE WHEN years <= 4 THEN '0-5' WHEN years BETWEEN 15 AND 44 THEN '15-44'
                WHEN years BETWEEN 45 AND 59 THEN '45-59' WHEN years >= 60 THEN '60+' END AS age_band
    FROM {{main_listings}}
)
SELECT encounter_id, period, site_code, member_id, sex, age AS age_years, service_code, diagnosis,
       class_caption AS visit_class, age_band, coalesce(of_sex, 0) AS band_sex_population,
       coalesce(of_band, 0) AS band_population
FROM {{classified_encounters}}
LEFT JOIN (SELECT *, count(*) AS of_sex FROM banded GROUP BY ALL) USING (period, site_code, age_band, sex)
LEFT JOIN (SELECT * EXCLUDE (sex), count(*) AS of_band FROM banded GROUP BY ALL) USING (period, site_code, age_band)
WHERE ts IS NOT NULL AND listed_class AND site_code NOT IN ('137705', '136420') AND sex IN ('F', 'M')
    AND age_band <> '6-14'
