SELECT file_path, row_no, column_no::INTEGER AS column_no, header,
       translate(lower(replace(replace(header, '-', ''), '  ', ' ')), ' ñ', '_n') AS column_name,
       cells[column_no] AS cell
FROM (SELECT *, generate_subscripts(headers, 1) AS column_no, unnest(headers) AS header FROM {{sheet_rows}})
