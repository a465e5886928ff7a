SELECT run_date, member_id, authorized_at, diagnosis, loaded_at
FROM {{loaded_hospital_events}}
WHERE kind = 'emergency'
