SELECT day, hour, count(*) FILTER (is_success) AS success_count, sum(amount)::DECIMAL(28, 2) AS amount
FROM log_notifications
GROUP BY day, hour
