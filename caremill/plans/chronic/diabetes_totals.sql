SELECT DATE '2024-06-15' AS period, site_code, coalesce(COLUMNS(* EXCLUDE (site_code)), 0)::BIGINT
FROM (
    SELECT coalesce(site_code, 'ALL') AS site_code, count(member_id) AS patients, sum(tested) AS tested,
           sum(covered) AS covered, sum(controlled) AS controlled, sum(month_nurse) AS month_nurse,
           sum(month_doctor) AS month_doctor, sum(year_nurse) AS year_nurse, sum(year_doctor) AS year_doctor,
           sum(year_visits) AS year_visits, sum(admitted) AS admitted, sum(emergency) AS emergency,
           sum(month_nurse) FILTER (controlled = 1) AS month_nurse_controlled,
           sum(month_doctor) FILTER (controlled = 1) AS month_doctor_controlled,
           sum(admitted) FILTER (covered = 1) AS admitted_covered,
           sum(emergency) FILTER (covered = 1) AS emergency_covered,
           sum(admitted) FILTER (covered = 0) AS admitted_uncovered,
           sum(emergency) FILTER (covered = 0) AS emergency_uncovered
    FROM sites LEFT JOIN {{diabetes_registry}} USING (site_code)
    GROUP BY ROLLUP (site_code)
)
LEFT JOIN {{site_adults}} USING (site_code)
