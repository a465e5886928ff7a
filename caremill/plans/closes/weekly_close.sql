WITH appended AS (
    SELECT 'feed_authorizations' AS target, run_date FROM {{feed_authorizations}}
    UNION ALL SELECT 'feed_lab_results', run_date FROM {{feed_lab_results}}
    UNION ALL SELECT 'dental_' || kind || 's', run_date FROM {{feed_dental}}
    UNION ALL SELECT 'feed_admissions', run_date FROM {{feed_admissions}}
    UNION ALL SELECT 'feed_emergencies', run_date FROM {{feed_emergencies}}
), replaced AS (
    SELECT 'staff_' || target AS target FROM {{feed_staff}}
    UNION ALL SELECT 'feed_chart_audits' FROM {{feed_chart_audits}}
), calls AS (
    SELECT unnest([DATE '2024-06-12', DATE '2024-06-14', DATE '2024-06-16', DATE '2024-07-08']) AS day
)
SELECT target, run_date, (SELECT min(day) FROM calls WHERE day >= run_date) AS called_on, count(*) AS row_count
FROM (
    FROM appended WHERE run_date <= '2024-07-08'
    UNION ALL SELECT target, unnest([DATE '2024-06-12', DATE '2024-07-08']) FROM replaced
)
GROUP BY target, run_date
