SELECT record_id, feed, j ->> 'id' AS id, try_strptime(j ->> 'created_at', '%Y-%m-%d %H:%M:%S') AS created_at,
       try_strptime(j ->> 'dated_on', '%Y-%m-%d')::DATE AS dated_on, j ->> 'name' AS name, j ->> 'exam_id' AS exam_id,
       j ->> 'member_id' AS member_id, j ->> 'provider_id' AS provider_id, j ->> 'total' AS total
FROM {{feed_objects}}
WHERE feed IN ('imaging_exam', 'imaging_patient', 'imaging_doctor', 'imaging_invoice')
  AND id IS NOT NULL AND created_at IS NOT NULL
QUALIFY rank() OVER (PARTITION BY feed, id ORDER BY created_at::DATE) = 1
