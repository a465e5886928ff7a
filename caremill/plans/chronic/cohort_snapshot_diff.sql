SELECT period, member_id, site_code,
       (lag(period) OVER (PARTITION BY member_id ORDER BY period) IS DISTINCT FROM period - INTERVAL 1 MONTH)::INTEGER
           AS is_new
FROM {{current_listings}}
WHERE diabetes = 1
