SELECT entered::DATE + gap::INTEGER AS report_date, line_id, order_no, authorization_no, member_id,
       try_strptime(birth_date, '%d/%m/%Y')::DATE AS birth_date, test_code, test_name, entered AS entered_at,
       tariff AS price
FROM (SELECT *, try_strptime(entered_at, '%d/%m/%Y %H:%M:%S') AS entered,
    unnest(range(1, 9)) AS gap FROM {{billed_lines}})
WHERE isodow(report_date) = 1
