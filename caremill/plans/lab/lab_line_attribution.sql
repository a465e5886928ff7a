WITH ordered AS (
    SELECT line_id, period, l.member_id, diagnosis_text, coalesce(a.diagnosis, diagnosis_text) AS dx,
           coalesce(referrer_id, provider_id) AS provider, upper(coalesce(referrer_name, provider_name)) AS shown_name
    FROM {{billed_lines}} l
    LEFT JOIN authorizations a ON a.authorization_no = l.authorization_no AND a.member_id = l.member_id
                              AND a.service_code = l.test_code AND year(printed_at) = year(file_date)
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY printed_at DESC, a.diagnosis NULLS LAST,
                                                             referrer_id NULLS LAST, referrer_name NULLS LAST) = 1
)
SELECT line_id, member_id, dx AS diagnosis,
       coalesce((SELECT min(caption) FROM code_lists WHERE list_name = 'icd10' AND code = dx),
           diagnosis_text) AS diagnosis_name,
       coalesce((SELECT min(caption) FROM code_lists WHERE list_name = 'condition' AND code = dx),
                'OTRAS PATOLOGIAS') AS health_condition,
       provider AS provider_id, shown_name AS provider_name,
       if(EXISTS (FROM encounters e WHERE e.member_id = o.member_id AND e.provider_id = o.provider
                  AND make_date(year(ts), month(ts), 15) = o.period), 'SI', 'NO') AS attended
FROM ordered o
