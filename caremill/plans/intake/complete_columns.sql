SELECT month AS period, column_name, row_count, row_count - filled AS null_count, filled = row_count AS kept
FROM (
    UNPIVOT (SELECT period AS month, count(*) AS row_count, count(COLUMNS(*)) FROM members GROUP BY members.period)
    ON COLUMNS(* EXCLUDE (month, row_count)) INTO NAME column_name VALUE filled
)
