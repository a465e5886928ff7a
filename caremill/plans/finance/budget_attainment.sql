WITH entries AS (
    SELECT stem AS centre, cells[list_position(headers, 'item')] AS item,
           list_position(['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre',
                          'octubre', 'noviembre', 'diciembre'],
                          lower(cells[list_position(headers, 'month_name')])) AS month_no,
           coalesce(try_cast(replace(cells[list_position(headers, 'amount')], '.', '') AS BIGINT), 0) AS amount
    FROM {{sheet_rows}}
    WHERE file_path LIKE 'budget/%'
), net AS (
    SELECT centre, month_no, sum(amount)::BIGINT AS net_income
    FROM entries WHERE item = 'Total Ingresos Netos' AND month_no IS NOT NULL GROUP BY ALL
)
SELECT centre, month_no, net_income,
       ((SELECT sum(net_income) FROM net o WHERE o.month_no = n.month_no)
        - (SELECT coalesce(sum(amount), 0) FROM entries e
           WHERE e.month_no = n.month_no AND e.centre = 'diagnostics' AND item = 'Ingreso Imágenes'))::BIGINT
               AS overall_total,
       (SELECT coalesce(sum(net_income), 0) FROM net o JOIN sites ON o.centre = site_code
        WHERE o.month_no = n.month_no AND is_main)::BIGINT AS main_sites_total
FROM net n
