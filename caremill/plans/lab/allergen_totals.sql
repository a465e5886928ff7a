SELECT make_date(year(entered_on), month(entered_on), 15) AS period, order_no, test_code, sum(amount)::BIGINT AS total
FROM (
    SELECT regexp_replace(cells[list_position(headers, 'order_no')], '\.0+$', '') AS order_no,
           regexp_replace(cells[list_position(headers, 'test_code')], '\.0+$', '') AS test_code,
           try_strptime(cells[list_position(headers, 'entered_on')], '%Y-%m-%d') AS entered_on,
           coalesce(try_cast(regexp_extract(cells[list_position(headers, 'amount')], '^[+-]?[0-9]+$') AS BIGINT),
               0) AS amount
    FROM {{sheet_rows}}
    WHERE file_path LIKE 'allergens/%'
)
WHERE order_no NOT IN ('', 'nan') AND test_code IS NOT NULL AND entered_on IS NOT NULL
GROUP BY ALL
