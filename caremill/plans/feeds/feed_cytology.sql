SELECT record_id, try_cast(regexp_extract(j ->> 'cytology_id', '^[0-9]{1,18}$') AS BIGINT) AS cytology_id,
       j ->> 'member_id' AS member_id, j ->> 'site_code' AS site_code,
       try_strptime(j ->> 'ordered_on', '%Y-%m-%d')::DATE AS ordered_on,
       try_strptime(j ->> 'sampled_on', '%Y-%m-%d')::DATE AS sampled_on,
       j ->> 'finding' AS finding, try_strptime(j ->> 'recorded_at', '%Y-%m-%d %H:%M:%S') AS recorded_at
FROM {{feed_objects}}
WHERE feed = 'cytology' AND cytology_id IS NOT NULL AND recorded_at IS NOT NULL
QUALIFY rank() OVER (PARTITION BY cytology_id ORDER BY recorded_at::DATE) = 1
