SELECT province_code, count(*) FILTER (NOT is_notification) AS request_count,
       count(*) FILTER (is_notification) AS notification_count,
       sum(if(is_notification, amount, 0))::DECIMAL(28, 2) AS amount,
       min(append_time) AS first_seen, max(append_time) AS last_seen
FROM log_facts ANTI JOIN provinces USING (province_code)
GROUP BY province_code
