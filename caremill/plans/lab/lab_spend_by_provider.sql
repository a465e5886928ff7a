SELECT period, provider_id, line_count, order_count, spend, coalesce(delivered, 0) AS services,
       spend / delivered AS spend_per_service, spend / nullif(sum(spend) OVER (PARTITION BY period), 0) AS share
FROM (
    SELECT period, provider_id, count(*) AS line_count, count(DISTINCT order_no) AS order_count,
           sum(tariff)::BIGINT AS spend
    FROM {{billed_lines}} WHERE provider_id NOT IN ('', '0') GROUP BY ALL
)
LEFT JOIN (SELECT make_date(year(ts), month(ts), 15) AS period, provider_id,
    count(*) AS delivered FROM encounters GROUP BY ALL)
     USING (period, provider_id)
