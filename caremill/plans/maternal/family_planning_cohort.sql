WITH lists AS (
    SELECT feed, j ->> 'member_id' AS member_id, j ->> 'reason' AS reason,
           try_strptime(j ->> 'contacted_at', '%Y-%m-%d %H:%M:%S')::DATE AS contacted_on
    FROM {{feed_objects}}
), women AS (
    SELECT *,
           EXISTS (FROM encounters e WHERE e.member_id = m.member_id AND e.sex = 'F'
                   AND regexp_full_match(diagnosis, 'G40[0-69]'))::INTEGER AS mental_health,
           (SELECT max(ts) FROM encounters e WHERE e.member_id = m.member_id AND e.sex = 'F' AND ts > '2023-06-15'
            AND provider_id IN (SELECT provider_id FROM staff WHERE title = 'ENFERMERA ASISTENCIAL'))
                AS last_nurse_visit,
           EXISTS (FROM lists l WHERE l.member_id = m.member_id AND feed = 'planning_inactive'
                   AND reason <> 'Vasectomia')::INTEGER AS inactive,
           EXISTS (FROM lists l WHERE l.member_id = m.member_id AND feed = 'planning_contact'
                   AND contacted_on BETWEEN '2024-06-15' AND '2024-06-30')::INTEGER AS managed
    FROM {{current_listings}} m
    WHERE period = '2024-06-15' AND sex = 'F' AND age BETWEEN 14 AND 49
)
SELECT member_id, period, first_name, last_name, age, site_code, phone, mobile, mental_health, last_nurse_visit,
       inactive, managed
FROM women
WHERE age <= 18 OR 1 IN (mental_health, chronic, hypertension, diabetes, renal, autoimmune, coagulation, copd,
                         cervical_cancer, breast_cancer, rce, suspected_abuse)
