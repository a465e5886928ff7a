WITH typed AS (
    SELECT * REPLACE (
        coalesce(try_cast(trunc(try_cast(children AS DECIMAL(38, 12))) AS INTEGER), 0) AS children,
        coalesce(salary, 0) AS salary)
    FROM staff
)
SELECT 'historical' AS target, * FROM typed
UNION ALL
SELECT 'active', * FROM typed WHERE state = '1'
