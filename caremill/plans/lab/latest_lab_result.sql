SELECT member_id, test_name, validated_at,
       try_cast(regexp_extract(result, '^[<>]?([0-9]{1,7}(\.[0-9]{1,2})?)$', 1) AS DECIMAL(9, 2)) AS reading
FROM lab_results
WHERE panel IS NULL AND test_name IS NOT NULL AND validated_at IS NOT NULL AND reading IS NOT NULL
  AND member_id NOT IN ('', '0', '00', '000', 'noencontrado', 'Noencontrado')
QUALIFY row_number() OVER (PARTITION BY member_id, test_name ORDER BY validated_at DESC, reading DESC) = 1
