SELECT date_trunc('week', inserted_at)::DATE + 7 AS run_date, * EXCLUDE (panel)
FROM lab_results
WHERE panel IS NULL AND inserted_at IS NOT NULL
