SELECT day, hour, minute, count(*) FILTER (NOT is_late) AS order_count,
       count(*) FILTER (NOT is_late AND is_success) AS success_count, count(*) FILTER (is_late) AS late_count
FROM (
    SELECT *, append_time >= date_trunc('minute', event_time) + INTERVAL 11 MINUTES AS is_late FROM log_notifications
)
GROUP BY day, hour, minute
