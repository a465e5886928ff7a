SELECT make_date(year(validated_at), month(validated_at), 15) AS period, order_no, member_id, test_name, result,
       validated_at, provider_name
FROM lab_results
WHERE panel IS NULL AND validated_at IS NOT NULL AND result = 'POSITIVO'
  AND test_name = 'PRUEBA INMUNOLÓGICA DE EMBARAZO (HCG Cualitativa)'
