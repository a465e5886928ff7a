WITH hospital AS (SELECT * FROM {{june_hospital_events}} WHERE list_name = 'hypertension_dx')
SELECT member_id, period, first_name, last_name, sex, age, site_code, phone, mobile,
       EXISTS (FROM encounters e JOIN code_lists ON code = service_code AND list_name = 'hypertension_visit'
               WHERE e.member_id = m.member_id AND ts > '2023-11-03' AND ts <= '2024-06-01')::INTEGER AS covered,
       EXISTS (FROM hospital h WHERE h.member_id = m.member_id AND kind = 'admission')::INTEGER AS admitted,
       EXISTS (FROM hospital h WHERE h.member_id = m.member_id AND kind = 'emergency')::INTEGER AS emergency
FROM {{current_listings}} m
WHERE period = '2024-06-15' AND hypertension = 1
