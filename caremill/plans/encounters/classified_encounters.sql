-- Encounters with their period, site, visit class and stated age. listed_class tells whether the list has the code.
SELECT e.*, make_date(year(ts), month(ts), 15) AS period, site_name, is_main, population_history,
       date_trunc('month', loaded_at - INTERVAL 1 DAY)::DATE + 14 AS open_period,
       c.code IS NOT NULL AS listed_class, c.caption AS class_caption, coalesce(c.caption, 'OTRO') AS visit_class,
       try_cast(regexp_extract(age_years, '^[0-9]{1,9}$') AS INTEGER) AS age,
       CASE WHEN age <= 5 THEN '0-5' WHEN age <= 14 THEN '6-14' WHEN age <= 44 THEN '15-44'
            WHEN age <= 59 THEN '45-59' WHEN age >= 60 THEN '60+' END AS age_band
FROM encounters e
LEFT JOIN sites s ON s.site_code = e.site_code
LEFT JOIN (SELECT code, min(caption) AS caption FROM code_lists WHERE list_name = 'visit_class' GROUP BY code) c
       ON c.code = e.service_code
