SELECT target, sink, run_date, max(seen) AS last_loaded_at,
       count(*) FILTER (seen::DATE = run_date) = 0 AS due_daily,
       count(*) FILTER (yearweek(seen) = yearweek(run_date)) = 0 AS due_weekly,
       count(*) FILTER (last_day(seen) = last_day(run_date)) = 0 AS due_monthly,
       count(*) FILTER (seen::DATE = run_date) > 0 AS upstream_ready
FROM (
    SELECT *, if(loaded_at::DATE <= run_date, loaded_at, NULL) AS seen
    FROM (
        SELECT j ->> 'target' AS target, j ->> 'sink' AS sink,
               try_strptime(j ->> 'loaded_at', '%Y-%m-%d %H:%M:%S') AS loaded_at,
               unnest([DATE '2024-06-19', DATE '2024-06-23', DATE '2024-07-01']) AS run_date
        FROM {{feed_objects}}
        WHERE feed = 'load_ledger'
    )
)
WHERE target IS NOT NULL AND sink IS NOT NULL
GROUP BY ALL
