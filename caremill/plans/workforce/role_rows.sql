SELECT file_path, row_no, stem AS site_code, cells[list_position(headers, 'provider_id')] AS provider_id,
       cells[list_position(headers, 'Full Name')] AS full_name, cells[list_position(headers, 'title')] AS title,
       cells[list_position(headers, 'role')] AS role, cells[list_position(headers, 'role_2')] AS role_2
FROM {{sheet_rows}}
WHERE file_path LIKE 'roles/%'
