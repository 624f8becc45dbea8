SELECT day, minute, count(*) AS order_count, count(*) FILTER (is_success) AS success_count
FROM log_notifications
GROUP BY day, minute
