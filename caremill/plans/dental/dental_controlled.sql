WITH keyed AS (
    SELECT split_part(visit_key, '-', 3) AS member_id,
           try_strptime(array_to_string(string_split(visit_key, '-')[4:6], '-'), '%Y-%m-%d')::DATE AS seen_on
    FROM dental_records
    WHERE kind = 'procedure'
), employed AS (
    SELECT * FROM staff WHERE state = '1'
    QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY staff_id DESC) = 1
)
SELECT make_date(year(visit_date), month(visit_date), 15) AS period, visit_key, member_id, provider_id,
       if(staff_id IS NULL, '', concat(first_names, ' ', last_names)) AS provider_name,
       coalesce(title, '') AS provider_title, visit_date, site_code,
       (SELECT count(DISTINCT seen_on) FROM keyed k
        WHERE k.member_id = v.member_id AND k.member_id NOT IN ('', '0', '00', '000', 'noencontrado', 'Noencontrado')
          AND date_diff('month', seen_on, v.visit_date) BETWEEN 0 AND 2) AS visit_days
FROM dental_records v LEFT JOIN employed USING (provider_id)
WHERE kind = 'visit' AND visit_date IS NOT NULL AND controlled = '1'
  AND member_id IS DISTINCT FROM '0' AND provider_id IS DISTINCT FROM ''
