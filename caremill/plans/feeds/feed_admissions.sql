SELECT run_date, member_id, event_no, admitted_at, discharged_at, diagnosis, coalesce(stay_days, 0) AS stay_days,
       coalesce(icu_days, 0) AS icu_days, coalesce(step_down_days, 0) AS step_down_days, loaded_at
FROM {{loaded_hospital_events}}
WHERE kind = 'admission'
