SELECT day, province_code, count(*) AS order_count, count(*) FILTER (is_success) AS success_count,
       sum(amount)::DECIMAL(28, 2) AS amount, sum(latency_ms)::BIGINT AS latency_ms
FROM (
    SELECT DISTINCT ON (bussiness_rst, chargefee, province_code, order_id, request_id, receive_notify_time) *
    FROM log_notifications
)
GROUP BY day, province_code
