-- The member lines of all roster files. Latin-1 is decoded byte by byte.
WITH files AS (
    SELECT file_path, regexp_split_to_array(regexp_replace(body, '\r?\n$', ''), '\r?\n') AS lines
    FROM (
        SELECT file_path,
               array_to_string([chr(('0x' || code)::INTEGER) FOR code IN regexp_extract_all(hex(file_bytes), '..')],
                   '') AS body
        FROM landed_files
        WHERE file_path LIKE 'roster/%'
    )
), numbered AS (
    SELECT file_path, len(lines) AS line_count, generate_subscripts(lines, 1) AS line_no,
           unnest(lines) AS line FROM files
), split AS (
    SELECT file_path, line_no, (split_part(file_path, '/', 2) || '-15')::DATE AS period,
           [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM numbered
    WHERE line_no BETWEEN 2 AND line_count - 2
)
SELECT file_path, line_no, period, f[1] AS member_id, f[2] AS name, f[3] AS last_name, f[4] AS sex,
       try_strptime(f[5], '%d/%m/%Y')::DATE AS birth_date, f[6] AS roster_name,
       (SELECT min(site_code) FROM sites WHERE is_main AND sites.roster_name = f[6]) AS site_code,
       f[7] AS policy_holder_id
FROM split
WHERE len(f) = 7
