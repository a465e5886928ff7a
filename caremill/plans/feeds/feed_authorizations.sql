-- Each key's loads form a chain: after one, the next is the first run that no longer remembers it.
WITH RECURSIVE offered AS (
    SELECT *, printed_at::DATE + gap::INTEGER AS run_date,
           dense_rank() OVER (ORDER BY authorization_no, service_code) AS k
    FROM (SELECT *, unnest(range(1, 9)) AS gap FROM authorizations)
    WHERE isodow(printed_at::DATE + gap::INTEGER) = 1
), runs AS (
    SELECT k, run_date, max(printed_at::DATE) AS newest FROM offered GROUP BY ALL
), steps AS (
    SELECT a.k, a.run_date, min(b.run_date) AS next_run
    FROM runs a JOIN runs b ON a.k = b.k AND a.newest < b.run_date - INTERVAL 1 MONTH
    GROUP BY ALL
), loaded AS (
    SELECT k, min(run_date) AS run_date FROM runs GROUP BY k
    UNION ALL
    SELECT k, next_run FROM loaded JOIN steps USING (k, run_date)
)
SELECT run_date, authorization_no, service_code, member_id, diagnosis, printed_at, expires_at, referrer_id,
       referrer_name, coalesce(quantity, 0) AS quantity, site_code
FROM offered JOIN loaded USING (k, run_date)
