-- Each key's loads form a chain: after one, the next is the first run that no longer remembers it.
WITH RECURSIVE offered AS (
    SELECT *, loaded_at::DATE + gap::INTEGER AS run_date,
           dense_rank() OVER (ORDER BY kind, member_id, if(kind = 'admission', discharged_at, authorized_at)::DATE,
                                       if(kind = 'admission', event_no, diagnosis)) AS k
    FROM (SELECT *, unnest(range(0, 8)) AS gap FROM hospital_events)
    WHERE isodow(loaded_at::DATE + gap::INTEGER) = 7
), runs AS (
    SELECT k, run_date, max(loaded_at::DATE) AS newest FROM offered GROUP BY ALL
), steps AS (
    SELECT a.k, a.run_date, min(b.run_date) AS next_run
    FROM runs a JOIN runs b ON a.k = b.k AND a.newest < b.run_date - INTERVAL 1 MONTH
    GROUP BY ALL
), loaded AS (
    SELECT k, min(run_date) AS run_date FROM runs GROUP BY k
    UNION ALL
    SELECT k, next_run FROM loaded JOIN steps USING (k, run_date)
)
SELECT * FROM offered JOIN loaded USING (k, run_date)
