SELECT period, site_code, if(is_main, 'roster', 'projected') AS source,
       if(is_main, (SELECT count(*) FROM members m WHERE m.period = p.period AND m.site_code = s.site_code),
          floor(population_history[-1].headcount * 1.05)::BIGINT) AS population,
       (SELECT count(*) FROM {{main_listings}} m WHERE m.period = p.period) AS overall_population
FROM (SELECT DISTINCT period FROM members) p, sites s
WHERE is_main OR population_history[-1].headcount IS NOT NULL
