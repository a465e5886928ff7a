SELECT period, count(*) AS patients, count(*) FILTER (outcome = 'on_target') AS on_target,
       count(*) FILTER (outcome = 'improving') AS improving, count(*) FILTER (outcome = 'uncontrolled') AS uncontrolled,
       count(*) FILTER (outcome = 'untested') AS untested, sum(controlled) / count(*) AS control_rate
FROM {{monthly_glycemic_outcomes}}
GROUP BY period
