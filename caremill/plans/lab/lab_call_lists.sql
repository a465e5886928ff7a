WITH invoice AS MATERIALIZED (
    SELECT i.*, l.file_date FROM {{lab_invoice}} i JOIN lab_lines l USING (line_id)
), results AS (
    SELECT row_number() OVER () AS result_no, validated_at::DATE AS report_date, * EXCLUDE (member_id, provider_name)
    FROM lab_results
    WHERE pathology IN ('true', 'false') AND result <> 'MEMO' AND ref_min <> 'undefined' AND authorization_no <> '1'
), matched AS (
    SELECT r.*, member_id, provider_id, provider_name, provider_title, provider_site, role,
           (SELECT max(period) FROM (SELECT DISTINCT period FROM members)
            WHERE period <= make_date(year(report_date), month(report_date), 15)) AS period
    FROM results r JOIN invoice i USING (authorization_no)
    WHERE provider_site <> 'EXTERNO' AND file_date <= report_date AND i.entered_at >= report_date - INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY result_no, member_id, provider_id ORDER BY line_id) = 1
)
SELECT DISTINCT report_date, pathology, member_id, first_name, last_name, mobile, upper(email) AS email, order_no,
       test_name, result, ref_min, ref_max, validated_at, entered_at, authorization_no, provider_id, provider_name,
       provider_title, provider_site,
       (SELECT arg_max_null(s.email, staff_id) FROM staff s WHERE s.provider_id = m.provider_id AND state = '1')
           AS provider_email,
       role, report_date IN (SELECT file_date FROM invoice) AS exported
FROM matched m JOIN {{current_listings}} USING (period, member_id)
