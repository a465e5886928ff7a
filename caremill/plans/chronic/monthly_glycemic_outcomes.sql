-- Every period's diabetic members, judged by the readings of that period's year.
WITH readings AS (
    SELECT member_id, validated_at,
           try_cast(regexp_extract(result, '^[<>]?([0-9]{1,7}(\.[0-9]{1,2})?)$', 1) AS DECIMAL(9, 2)) AS reading
    FROM lab_results
    WHERE panel IS NULL AND test_name = 'HEMOGLOBINA GLICOSILADA' AND reading IS NOT NULL
), ends AS (
    SELECT period, m.member_id, age, site_code, mobile,
           first(reading ORDER BY validated_at, reading) AS earliest,
           last(reading ORDER BY validated_at, reading) AS latest,
           min(validated_at) AS first_at, max(validated_at) AS last_at
    FROM {{current_listings}} m
    LEFT JOIN readings r ON r.member_id = m.member_id AND validated_at::DATE BETWEEN period - 14 - 365
        AND last_day(period)
    WHERE diabetes = 1
    GROUP BY ALL
)
SELECT *, CASE WHEN latest IS NULL THEN 'untested'
               WHEN age < 65 AND latest <= 7 OR age >= 65 AND latest <= 8 THEN 'on_target'
               WHEN last_at >= first_at + INTERVAL 335 DAY
                AND earliest - latest >= CASE WHEN earliest > 10 THEN 2 WHEN earliest >= 8 THEN 1 ELSE 0.5 END
                    THEN 'improving'
               ELSE 'uncontrolled' END AS outcome,
       (outcome IN ('on_target', 'improving'))::INTEGER AS controlled
FROM ends
