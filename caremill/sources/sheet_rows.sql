-- Every row of every readable sheet, with the sheet's headers.
SELECT file_path, regexp_extract(file_path, '([^/]*)\.json$', 1) AS stem, headers,
       generate_subscripts(body, 1) AS row_no, unnest(body) AS cells
FROM (
    SELECT file_path, from_json(j -> 'columns', '["VARCHAR"]') AS headers,
           from_json(j -> 'rows', '[["VARCHAR"]]') AS body
    FROM {{json_files}}
    WHERE json_type(j -> 'columns') = 'ARRAY' AND json_type(j -> 'rows') = 'ARRAY'
)
