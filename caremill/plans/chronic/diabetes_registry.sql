WITH hospital AS (SELECT * FROM {{june_hospital_events}} WHERE list_name = 'diabetes_dx'), visits AS (
    SELECT member_id, ts, service_code, service_code IN ('70302', '8903056') AS nurse,
           strftime(ts, '%Y-%m') = '2024-06' AS june
    FROM encounters
    WHERE ts >= '2023-06-01' AND service_code IN (SELECT code FROM code_lists WHERE list_name = 'diabetes_visit')
)
SELECT member_id, period, site_code, mobile,
       (member_id NOT IN (SELECT member_id FROM {{current_listings}} WHERE period = '2024-05-15'
           AND diabetes = 1))::INTEGER AS is_new,
       EXISTS (FROM lab_results r WHERE r.member_id = m.member_id AND panel IS NULL
           AND test_name = 'HEMOGLOBINA GLICOSILADA'
               AND validated_at >= '2023-11-03' AND validated_at < '2024-07-01')::INTEGER AS tested,
       EXISTS (FROM visits v WHERE v.member_id = m.member_id AND ts > '2023-11-03' AND ts < '2024-06-01')::INTEGER
           AS covered,
       controlled,
       (SELECT count(*) FROM visits v WHERE v.member_id = m.member_id AND june AND nurse) AS month_nurse,
       (SELECT count(*) FROM visits v WHERE v.member_id = m.member_id AND june AND NOT nurse) AS month_doctor,
       (SELECT count(*) FROM visits v WHERE v.member_id = m.member_id AND service_code = '70302') AS year_nurse,
       (SELECT count(*) FROM visits v WHERE v.member_id = m.member_id AND NOT nurse) AS year_doctor,
       (SELECT count(*) FROM visits v WHERE v.member_id = m.member_id) AS year_visits,
       EXISTS (FROM hospital h WHERE h.member_id = m.member_id AND kind = 'admission')::INTEGER AS admitted,
       EXISTS (FROM hospital h WHERE h.member_id = m.member_id AND kind = 'emergency')::INTEGER AS emergency
FROM {{monthly_glycemic_outcomes}} m
WHERE period = '2024-06-15'
