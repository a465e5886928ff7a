SELECT coalesce(strftime(loaded_at, '%Y-%m-%d'), 'UNKNOWN') AS load_date, count(*) AS row_count,
       count(*) FILTER (ts IS NULL) AS no_time, count(*) FILTER (period <> open_period) AS other_month,
       count(*) FILTER (coalesce(member_id, '') IN ('', '0', '00', '000', 'noencontrado', 'Noencontrado'))
           AS bad_member,
       count(*) FILTER (is_main IS NULL) AS unknown_site, count(*) FILTER (NOT on_staff) AS unknown_provider,
       count(*) FILTER (NOT regexp_full_match(coalesce(age_years, ''), '[0-9]+')) AS bad_age,
       count(*) FILTER (sending > 1) AS repeated
FROM (
    SELECT *, EXISTS (FROM staff s WHERE s.provider_id = e.provider_id) AS on_staff,
           row_number() OVER (PARTITION BY ts::DATE, order_no, service_code ORDER BY encounter_id) AS sending
    FROM {{classified_encounters}} e
)
GROUP BY ALL
