-- The lab lines that are not blank, with their period and tariff.
SELECT *, make_date(year(file_date), month(file_date), 15) AS period,
       coalesce((SELECT max(amount) FROM code_lists WHERE list_name = 'tariff' AND code = test_code), 0) AS tariff
FROM lab_lines
WHERE coalesce(order_no, authorization_no, member_id, sex, birth_date, age_text, entered_at, site, diagnosis_text,
               provider_id, provider_name, test_code, test_name, result) IS NOT NULL
