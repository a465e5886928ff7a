WITH listed AS (FROM {{main_listings}}), per_site AS (
    SELECT period, site_code, count(*) AS everyone, count(*) FILTER (years < 18) AS minors,
           count(*) FILTER (years >= 18) AS adults, count(*) FILTER (years >= 18 AND sex = 'F') AS women
    FROM listed GROUP BY ALL
), first_visits AS (
    SELECT period, site_code, is_main
    FROM {{classified_encounters}}
    WHERE ts IS NOT NULL AND member_id IS NOT NULL
      AND service_code IN (SELECT code FROM code_lists WHERE list_name = 'maternity_visit')
    QUALIFY row_number() OVER (PARTITION BY period, member_id ORDER BY ts, encounter_id) = 1
)
SELECT period, authorization_no, printed_at, site_code, member_id, sex,
       try_cast(regexp_replace(age_text, '[^0-9]', '', 'g') AS INTEGER) AS age, service_code, specialty, diagnosis,
       referrer_id, coalesce(everyone, 0) AS site_population, coalesce(minors, 0) AS minors,
       coalesce(adults, 0) AS adults, coalesce(women, 0) AS adult_women, coalesce(pregnant, 0) AS maternity,
       coalesce(overall, 0) AS overall_population, coalesce(status, 'EXTERNO') AS provider_status,
       coalesce(site, 'EXTERNO') AS provider_site, coalesce(title, 'EXTERNO') AS provider_title
FROM (SELECT *, make_date(year(printed_at), month(printed_at), 15) AS period FROM authorizations
    WHERE printed_at IS NOT NULL)
JOIN (SELECT code AS service_code,
    min(caption) AS specialty FROM code_lists WHERE list_name = 'specialty' GROUP BY code)
     USING (service_code)
LEFT JOIN per_site USING (period, site_code)
LEFT JOIN (SELECT period, site_code, count(*) AS pregnant FROM first_visits WHERE is_main GROUP BY ALL)
    USING (period, site_code)
LEFT JOIN (SELECT period, count(*) AS overall FROM listed GROUP BY ALL) USING (period)
LEFT JOIN {{latest_staff}} ON provider_id = referrer_id
