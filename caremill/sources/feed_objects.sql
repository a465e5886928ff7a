-- The feed records whose payload is a JSON object.
SELECT record_id, feed, j
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM feed_records)
WHERE json_type(j) = 'OBJECT'
