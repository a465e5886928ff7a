SELECT target, loaded_at::DATE AS run_date, count(*) AS row_count
FROM (
    SELECT 'feed_encounters' AS target, encounter_id FROM {{feed_encounters}}
    UNION ALL SELECT 'encounter_audit', encounter_id FROM {{encounter_audit}}
    UNION ALL SELECT 'diagnosis_facts', encounter_id FROM {{diagnosis_facts}}
)
JOIN encounters USING (encounter_id)
GROUP BY ALL
