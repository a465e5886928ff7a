-- The landed files that hold valid JSON.
SELECT file_path, CASE WHEN json_valid(body) THEN body::JSON END AS j
FROM (SELECT file_path, try(decode(file_bytes)) AS body FROM landed_files WHERE file_path LIKE '%.json')
