SELECT period, site_code, specialty, count(*) AS referrals,
       CASE WHEN bool_or(service_code = '50130') THEN max(minors)
            WHEN bool_or(service_code = '50120') THEN max(adults)
            WHEN bool_or(service_code = '50140') THEN max(adult_women)
            WHEN bool_or(service_code IN ('50380', '50382')) THEN max(maternity)
            ELSE max(site_population) END AS population,
       1000 * referrals / nullif(population, 0) AS per_thousand
FROM {{referral_facts}}
WHERE site_code IN (SELECT site_code FROM sites WHERE is_main)
GROUP BY period, site_code, specialty
