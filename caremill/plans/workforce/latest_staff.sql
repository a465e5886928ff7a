-- Each provider's latest record, with the status that all their records give.
SELECT *, CASE WHEN bool_or(state = '1') OVER provider THEN 'ACTIVO'
               WHEN bool_or(coalesce(state, '2') IN ('2', '3')) OVER provider THEN 'INACTIVO' END AS status
FROM staff
WINDOW provider AS (PARTITION BY provider_id)
QUALIFY staff_id = max(staff_id) OVER provider
