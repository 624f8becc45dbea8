SELECT CASE grouping(province, day, hour) WHEN 7 THEN 'all' WHEN 5 THEN 'day' WHEN 4 THEN 'hour'
            WHEN 3 THEN 'province' WHEN 1 THEN 'province_day' ELSE 'province_hour' END AS level,
       province, day, hour, count(*) AS order_count, count(*) FILTER (is_success) AS success_count,
       sum(amount)::DECIMAL(28, 2) AS amount, sum(latency_ms)::BIGINT AS latency_ms
FROM log_notifications
GROUP BY ROLLUP (province), ROLLUP (day, hour)
HAVING order_count > 0
