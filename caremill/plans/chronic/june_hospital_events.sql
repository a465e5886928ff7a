-- The discharges and emergency visits of June 2024, with each list that holds their diagnosis.
SELECT member_id, kind, list_name
FROM hospital_events JOIN code_lists ON code = diagnosis
WHERE strftime(CASE kind WHEN 'admission' THEN discharged_at WHEN 'emergency' THEN authorized_at END,
    '%Y-%m') = '2024-06'
