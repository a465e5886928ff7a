WITH clinic AS (
    SELECT j ->> 'provider_id' AS provider_id, try_cast(j ->> 'hours' AS DOUBLE) AS hours,
           try(make_date((j ->> 'year')::INTEGER, (j ->> 'month')::INTEGER, 15)) AS period
    FROM {{feed_objects}}
    WHERE feed = 'clinic_hours'
    QUALIFY row_number() OVER (PARTITION BY provider_id, period ORDER BY record_id DESC) = 1
), placed AS (
    SELECT d.* EXCLUDE (site_code), coalesce(m.age, 0) AS age,
           CASE WHEN m.site_code IN (SELECT site_code FROM sites WHERE is_main) THEN m.site_code
                ELSE nullif(regexp_extract(visit_key, '-([0-9]+)', 1), '') END AS site_code
    FROM (SELECT *, make_date(year(visit_date), month(visit_date), 15) AS period FROM dental_records) d
    LEFT JOIN {{current_listings}} m ON m.period = d.period AND m.member_id = d.member_id
    WHERE kind = 'procedure' AND visit_date IS NOT NULL AND d.member_id IS DISTINCT FROM '0'
), counts AS (
    SELECT period, site_code, count(*) AS site_population, count(*) FILTER (years > 2) AS over_2,
           count(*) FILTER (years <= 4) AS up_to_4, count(*) FILTER (years BETWEEN 5 AND 19) AS from_5_to_19,
           count(*) FILTER (years BETWEEN 3 AND 15) AS from_3_to_15, count(*) FILTER (years > 12) AS over_12
    FROM {{main_listings}} WHERE member_id IS NOT NULL GROUP BY ALL
)
SELECT detail_id, period, visit_key, member_id, provider_id, visit_date, procedure_code,
       strftime(TIMESTAMP '2000-01-01' + to_seconds(starts_s), '%H:%M:%S') AS starts,
       strftime(TIMESTAMP '2000-01-01' + to_seconds(ends_s), '%H:%M:%S') AS ends, hours, site_code, age,
       coalesce(site_population, 0) AS site_population, coalesce(over_2, 0) AS over_2, coalesce(up_to_4, 0) AS up_to_4,
       coalesce(from_5_to_19, 0) AS from_5_to_19, coalesce(from_3_to_15, 0) AS from_3_to_15,
       coalesce(over_12, 0) AS over_12
FROM placed LEFT JOIN clinic USING (provider_id, period) LEFT JOIN counts USING (period, site_code)
