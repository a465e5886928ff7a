WITH listed AS (FROM {{main_listings}}), budget AS (FROM {{budget_attainment}}), lines AS (
    SELECT line_id, member_id, if(year(file_date) = 2024, month(file_date), NULL) AS month_no,
           coalesce((SELECT min(site_name) FROM sites WHERE roster_name = upper(trim(site, ' '))),
               upper(trim(site, ' '))) AS site,
           (SELECT max(period) FROM (SELECT DISTINCT period FROM members) m WHERE m.period <= l.period) AS period
    FROM {{billed_lines}} l
), risk AS (
    SELECT j ->> 'member_id' AS member_id, try_cast(j ->> 'percentile' AS DOUBLE) AS percentile
    FROM {{feed_objects}}
    WHERE feed = 'risk'
    QUALIFY row_number() OVER (PARTITION BY j ->> 'member_id' ORDER BY record_id DESC) = 1
)
SELECT line_id, site, coalesce(site_name, site) AS enrolled_site, coalesce(at_site, 0) AS site_population,
       coalesce(overall, 0) AS overall_population, coalesce(net_income, 0) AS site_income,
       coalesce(month_total, 0) AS overall_income, coalesce(percentile, 0) AS risk_percentile
FROM lines
LEFT JOIN {{current_listings}} USING (period, member_id)
LEFT JOIN sites USING (site_code)
LEFT JOIN (SELECT period, site_code, count(*) AS at_site FROM listed GROUP BY ALL) USING (period, site_code)
LEFT JOIN (SELECT period, count(*) AS overall FROM listed GROUP BY ALL) USING (period)
LEFT JOIN (SELECT site_name AS site, min(site_code) AS centre FROM sites GROUP BY ALL) USING (site)
LEFT JOIN budget USING (centre, month_no)
LEFT JOIN (SELECT DISTINCT month_no, overall_total AS month_total FROM budget) USING (month_no)
LEFT JOIN risk USING (member_id)
