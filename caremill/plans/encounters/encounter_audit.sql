WITH listed AS (FROM {{main_listings}}), kept AS (
    SELECT *, if(period IN (SELECT period FROM listed), period, (period - INTERVAL 1 MONTH)::DATE) AS roster
    FROM {{classified_encounters}}
    WHERE period = open_period
    QUALIFY rank() OVER (PARTITION BY ts::DATE, order_no, service_code ORDER BY loaded_at::DATE) = 1
)
SELECT encounter_id, period, ts, order_no, site_code, site_name, member_id, sex, coalesce(age, 0) AS age_years,
       provider_id, provider_name, service_code, diagnosis, visit_class,
       coalesce(if(is_main, (SELECT count(*) FROM listed m WHERE m.period = k.roster AND m.site_code = k.site_code),
                   floor(population_history[-1].headcount * 1.05)::BIGINT), 0) AS site_population,
       (SELECT count(*) FROM listed m WHERE m.period = k.roster) AS overall_population,
       coalesce(site, 'EXTERNO') AS provider_site, coalesce(title, 'EXTERNO') AS provider_title, loaded_at
FROM kept k LEFT JOIN {{latest_staff}} USING (provider_id)
