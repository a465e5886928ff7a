WITH matched AS (
    SELECT validated_at::DATE AS report_date, r.* EXCLUDE (member_id), l.member_id, l.provider_id,
           (SELECT max(period) FROM (SELECT DISTINCT period FROM members)
            WHERE period <= make_date(year(validated_at), month(validated_at), 15)) AS period
    FROM lab_results r JOIN lab_lines l ON l.authorization_no = r.authorization_no
    WHERE pathology IN ('true', 'false') AND r.result <> 'MEMO' AND ref_min <> 'undefined' AND r.authorization_no <> '1'
      AND file_date BETWEEN validated_at::DATE - INTERVAL 1 MONTH AND validated_at::DATE
)
SELECT DISTINCT report_date, pathology, order_no, authorization_no, test_name, result, ref_min, ref_max, validated_at,
       member_id, mobile, upper(m.email) AS email, provider_id, site AS provider_site, title AS provider_title,
       if(state = '1', s.email, NULL) AS provider_email
FROM matched JOIN {{current_listings}} m USING (period, member_id) JOIN {{latest_staff}} s USING (provider_id)
WHERE site <> 'EXTERNO'
