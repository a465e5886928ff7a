SELECT kind, date_trunc('week', visit_date)::DATE + 7 AS run_date, detail_id, visit_key, member_id, provider_id,
       visit_date, site_code, controlled, procedure_code,
       strftime(TIMESTAMP '2000-01-01' + to_seconds(starts_s), '%H:%M:%S') AS starts,
       strftime(TIMESTAMP '2000-01-01' + to_seconds(ends_s), '%H:%M:%S') AS ends
FROM dental_records
WHERE kind IN ('visit', 'procedure') AND visit_date IS NOT NULL
QUALIFY rank() OVER (PARTITION BY kind, if(kind = 'visit', visit_key, detail_id::VARCHAR) ORDER BY run_date) = 1
