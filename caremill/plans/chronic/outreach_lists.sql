WITH lost AS (
    SELECT * FROM {{glycemic_control}} m
    WHERE NOT EXISTS (
        FROM encounters e JOIN code_lists ON code = service_code
            AND list_name IN ('diabetes_visit', 'hypertension_visit')
        WHERE e.member_id = m.member_id
          AND ts >= if(service_code IN ('3000052', '3000053', '3000054'), DATE '2024-01-01', DATE '2023-06-01'))
)
SELECT 'over_70' AS outreach, member_id, age, last_value, last_at FROM lost WHERE age > 70 AND last_value IS NOT NULL
UNION ALL
SELECT 'uncontrolled', member_id, age, last_value, last_at
FROM lost
WHERE controlled = 0 AND member_id IN (
    SELECT member_id FROM lab_results
    WHERE panel IS NULL AND test_name = 'HEMOGLOBINA GLICOSILADA' AND validated_at >= '2023-11-03'
        AND validated_at < '2024-07-01')
