-- Each key's passes form a chain: after one, the next is the first arrival that no longer remembers it.
WITH RECURSIVE arrivals AS (
    SELECT *, dense_rank() OVER (ORDER BY ts::DATE, order_no, service_code) AS k,
           row_number() OVER (ORDER BY loaded_at, encounter_id) AS turn
    FROM encounters
    WHERE loaded_at IS NOT NULL
), days AS (
    SELECT k, loaded_at::DATE AS arrived_on, min(turn) AS turn FROM arrivals GROUP BY ALL
), steps AS (
    SELECT a.turn, min(b.turn) AS next_turn
    FROM days a JOIN days b ON a.k = b.k AND a.arrived_on < b.arrived_on - INTERVAL 1 MONTH
    GROUP BY a.turn
), passed AS (
    SELECT min(turn) AS turn FROM days GROUP BY k
    UNION ALL
    SELECT next_turn FROM passed JOIN steps USING (turn)
)
SELECT encounter_id, ts, order_no, service_code, member_id, site_code, loaded_at FROM arrivals JOIN passed USING (turn)
