WITH entries(report, day, grouped_by, is_counted, amount) AS (
    SELECT 'daily_overview', day, [day], true, amount FROM log_notifications
    UNION ALL SELECT 'minute_of_hour_profile', day, [minute], true, NULL FROM log_notifications
    UNION ALL SELECT 'province_hourly_failures', day, [province, hour], NOT is_success, NULL FROM log_notifications
    UNION ALL SELECT 'hourly_volume', day, [hour], is_success, amount FROM log_notifications
    UNION ALL SELECT 'province_minute_volume', day, [province_code, hour, minute], is_success, amount FROM log_requests
    UNION ALL SELECT 'province_hourly_volume', day, [province_code, hour], is_success, amount FROM log_requests
)
SELECT report, day, count(DISTINCT grouped_by) AS group_count, count(*) FILTER (is_counted) AS message_count,
       sum(amount)::DECIMAL(28, 2) AS amount
FROM entries
GROUP BY report, day
