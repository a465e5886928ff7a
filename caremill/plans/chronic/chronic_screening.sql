WITH done AS (
    SELECT DISTINCT member_id, list_name
    FROM lab_results JOIN code_lists ON code = coalesce(panel, test_name)
        AND (list_name = 'urinalysis') = (panel IS NOT NULL)
    WHERE validated_at >= '2023-06-02' AND validated_at < '2024-07-01'
)
SELECT *, creatinine * urinalysis * microalbumin AS all_tests
FROM (
    SELECT member_id, period, first_name, last_name, sex, age, site_code, phone, mobile, diabetes, hypertension,
           EXISTS (FROM done d WHERE d.member_id = m.member_id AND list_name = 'creatinine')::INTEGER AS creatinine,
           EXISTS (FROM done d WHERE d.member_id = m.member_id AND list_name = 'urinalysis')::INTEGER AS urinalysis,
           EXISTS (FROM done d WHERE d.member_id = m.member_id AND list_name = 'microalbumin')::INTEGER AS microalbumin
    FROM {{current_listings}} m
    WHERE period = '2024-06-15' AND (diabetes = 1 OR hypertension = 1)
)
