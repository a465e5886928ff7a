SELECT encounter_id, period, open_period,
       CASE WHEN period IS NULL OR open_period IS NULL THEN 'undated' WHEN period = open_period THEN 'current'
            WHEN period < open_period THEN 'late' ELSE 'early' END AS route
FROM {{classified_encounters}}
