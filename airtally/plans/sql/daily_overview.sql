SELECT day, count(*) AS order_count, count(*) FILTER (is_success) AS success_count,
       sum(amount)::DECIMAL(28, 2) AS amount, sum(latency_ms)::BIGINT AS latency_ms
FROM log_notifications
GROUP BY day
