SELECT day, province, hour, count(*) FILTER (NOT is_success) AS fail_count
FROM log_notifications
GROUP BY day, province, hour
