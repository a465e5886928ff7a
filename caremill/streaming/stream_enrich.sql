WITH newest AS (SELECT * FROM {{main_listings}} WHERE period = (SELECT max(period) FROM members))
SELECT encounter_id, period, site_name, visit_class, coalesce(site, 'EXTERNO') AS provider_site,
       coalesce(title, 'EXTERNO') AS provider_title,
       (SELECT count(*) FROM newest m WHERE m.site_code = e.site_code) AS site_population,
       (SELECT count(*) FROM newest) AS overall_population
FROM {{classified_encounters}} e LEFT JOIN {{latest_staff}} USING (provider_id)
