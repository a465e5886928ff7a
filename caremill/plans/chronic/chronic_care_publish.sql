SELECT target, unnest(['warehouse', 'relational']) AS store, write_mode, row_count, least(row_count, 1) AS ledger_rows
FROM (
    SELECT 'chronic_screening' AS target, 'replace' AS write_mode, count(*) AS row_count FROM {{chronic_screening}}
    UNION ALL SELECT 'diabetes_registry', 'replace', count(*) FROM {{diabetes_registry}}
    UNION ALL SELECT 'hypertension_registry', 'replace', count(*) FROM {{hypertension_registry}}
    UNION ALL SELECT 'chronic_screening_totals', 'append', count(*) FROM {{chronic_screening_totals}}
    UNION ALL SELECT 'diabetes_totals', 'append', count(*) FROM {{diabetes_totals}}
    UNION ALL SELECT 'hypertension_totals', 'append', count(*) FROM {{hypertension_totals}}
    UNION ALL SELECT 'chronic_utilization', 'append', count(*) FROM {{chronic_utilization}}
)
