WITH checked AS (
    SELECT item ->> 'id' AS message_id, item ->> 'thread_id' AS thread_id, item ->> 'subject' AS subject,
           split_part(file_path, '/', 2)::DATE AS detected_on
    FROM (
        SELECT file_path, generate_subscripts(items, 1) AS place, unnest(items) AS item
        FROM (SELECT file_path, j -> '$[*]' AS items FROM {{json_files}} WHERE file_path LIKE 'mail/%')
    )
    WHERE message_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY file_path, place) = 1
)
SELECT DISTINCT make_date(year(detected_on), month(detected_on), 15) AS period, code AS subject_id, message_id,
       thread_id, detected_on
FROM checked JOIN code_lists ON list_name = 'mail_subject' AND amount = 1 AND contains(subject, caption || ' ' ||
     ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre', 'octubre', 'noviembre',
      'diciembre'][month(detected_on)] || ' ' || year(detected_on))
QUALIFY rank() OVER (PARTITION BY period, code ORDER BY detected_on) = 1
