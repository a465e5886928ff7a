WITH roles AS (
    SELECT * FROM {{role_rows}}
    QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY file_path DESC, row_no DESC) = 1
)
SELECT line_id, l.period, l.order_no, authorization_no, l.member_id,
       CASE sex WHEN 'F' THEN 'Femenino' WHEN 'M' THEN 'Masculino' WHEN 'I' THEN 'Indefinido' ELSE sex END AS sex,
       try_strptime(birth_date, '%d/%m/%Y')::DATE AS birth_date,
       try_cast(regexp_replace(age_text, '[^0-9]', '', 'g') AS INTEGER) AS age,
       try_strptime(entered_at, '%d/%m/%Y %H:%M:%S') AS entered_at, l.test_code, test_name, result, price, cost,
       section,
       diagnosis, diagnosis_name, health_condition, a.provider_id, a.provider_name, attended, p.site, enrolled_site,
       site_population, overall_population, site_income, overall_income, risk_percentile,
       coalesce(s.status, 'EXTERNO') AS provider_status,
       coalesce(s.site, 'EXTERNO') AS provider_site, coalesce(s.title, 'EXTERNO') AS provider_title,
       if(date_diff('month', hired_on, file_date + 1) - (day(hired_on) > day(file_date + 1))::INTEGER > 4, 2,
           1) AS tenure_flag,
       coalesce(role, 'Otro') AS role, coalesce(role_2, 'Otro') AS role_2
FROM {{billed_lines}} l
JOIN {{lab_line_pricing}} USING (line_id)
JOIN {{lab_line_attribution}} a USING (line_id)
JOIN {{lab_line_population}} p USING (line_id)
LEFT JOIN {{latest_staff}} s ON s.provider_id = a.provider_id
LEFT JOIN roles r ON r.provider_id = a.provider_id
