WITH audit AS MATERIALIZED (FROM {{encounter_audit}} WHERE loaded_at < DATE '2024-07-06'),
kept AS MATERIALIZED (FROM encounters SEMI JOIN audit USING (encounter_id))
FROM (
    WITH encounters AS (FROM kept)
    SELECT 'diagnosis_facts' AS target, period, site_code, count(*) AS row_count,
           count(DISTINCT encounter_id) AS visits, NULL::DOUBLE AS ratio
    FROM {{diagnosis_facts}} GROUP BY ALL
    UNION ALL
    SELECT 'prenatal_summary', period, site_code, count(*), sum(visits)::BIGINT, NULL
    FROM {{prenatal_summary}} WHERE period <= '2024-06-15' GROUP BY ALL
    UNION ALL
    SELECT 'chronic_utilization', period, site_code, count(*), sum(all_visits)::BIGINT, NULL
    FROM {{chronic_utilization}} GROUP BY ALL
    UNION ALL
    SELECT 'prenatal_ratio', period, coalesce(site_code, 'ALL'), 1, count(ts),
           count(ts) / nullif(count(*) FILTER (service_code IN ('70100', '7000075')), 0)
    FROM (VALUES (DATE '2024-05-15'), (DATE '2024-06-15')) AS months (period)
    LEFT JOIN (FROM encounters SEMI JOIN sites USING (site_code))
           ON service_code IN ('70100', '7000075', '70101', '7000076') AND date_diff('month', ts, period) BETWEEN 0 AND 8
    GROUP BY period, ROLLUP (site_code)
    HAVING grouping(site_code) = 1 OR count(ts) > 0
)
