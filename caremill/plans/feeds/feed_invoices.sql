SELECT record_id, j ->> 'item_id' AS item_id, j ->> 'payment_id' AS payment_id,
       try_strptime(j ->> 'invoiced_at', '%Y-%m-%d %H:%M:%S') AS invoiced_at,
       try_strptime(j ->> 'credit_note_at', '%Y-%m-%d %H:%M:%S') AS credit_note_at,
       coalesce(try_cast(trunc(try_cast(j ->> 'quantity' AS DECIMAL(38, 12))) AS BIGINT), 0) AS quantity,
       coalesce(try_cast(trunc(try_cast(j ->> 'price' AS DECIMAL(38, 12))) AS BIGINT), 0) AS price,
       coalesce(try_cast(trunc(try_cast(j ->> 'total' AS DECIMAL(38, 12))) AS BIGINT), 0) AS total
FROM {{feed_objects}}
WHERE feed = 'invoice' AND invoiced_at IS NOT NULL
