SELECT line_id, period, order_no, test_code, tariff, coalesce(total, tariff) AS price,
       coalesce(listed_cost, if(test_code IN ('906812', '906834', '908412'), tariff, 0)) AS cost,
       coalesce(listed_section, if(test_code IN ('906812', '906834', '908412'), 'EXAMENES REMISIONADO', 'N.A'))
           AS section
FROM {{billed_lines}}
LEFT JOIN (SELECT code AS test_code, max(amount) AS listed_cost, min(caption) AS listed_section
           FROM code_lists WHERE list_name = 'test_cost' GROUP BY code) USING (test_code)
LEFT JOIN {{allergen_totals}} USING (period, order_no, test_code)
