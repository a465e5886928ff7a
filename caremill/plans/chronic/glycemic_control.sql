SELECT member_id, age, earliest AS first_value, latest AS last_value, last_at, outcome, controlled
FROM {{monthly_glycemic_outcomes}}
WHERE period = '2024-06-15'
