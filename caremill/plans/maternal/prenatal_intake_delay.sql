WITH tested AS (
    SELECT period, member_id, min(validated_at)::DATE AS tested_on
    FROM {{positive_pregnancy_tests}}
    WHERE member_id NOT IN ('', '0', '00', '000', 'noencontrado', 'Noencontrado')
    GROUP BY ALL
)
SELECT period, t.member_id, tested_on, (min(ts) FILTER (ts >= tested_on))::DATE AS intake_on,
       (intake_on - tested_on)::INTEGER AS days_to_intake, coalesce(min(ts) < tested_on, false) AS already_in_care,
       count(ts) = 0 AS to_call
FROM tested t
LEFT JOIN encounters e ON e.member_id = t.member_id AND service_code IN ('70100', '7000075')
                      AND ts::DATE BETWEEN tested_on - 84 AND tested_on + 84
GROUP BY period, t.member_id, tested_on
