SELECT r.topic, r.partition_id, r.record_offset, r.order_id, r.request_id,
       CASE WHEN n.is_success THEN 'completed'
            WHEN NOT n.is_success THEN 'failed'
            WHEN (SELECT max(append_time) FROM log_messages) > r.append_time + INTERVAL 30 MINUTES THEN 'overdue'
            ELSE 'waiting' END AS outcome,
       n.append_time AS notified_at
FROM log_requests r
LEFT JOIN log_notifications n
    ON n.order_id = r.order_id AND n.request_id = r.request_id
    AND n.append_time BETWEEN r.append_time - INTERVAL 30 MINUTES AND r.append_time + INTERVAL 30 MINUTES
WHERE r.is_success AND r.order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY r.topic, r.partition_id, r.record_offset ORDER BY n.append_time, n.is_success DESC
) = 1
