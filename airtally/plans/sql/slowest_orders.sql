SELECT day, province_code,
       row_number() OVER (
           PARTITION BY day, province_code ORDER BY latency_ms DESC, topic, partition_id, record_offset
       )::INT AS rank,
       topic, partition_id, record_offset, order_id, request_id, latency_ms
FROM log_notifications
WHERE is_success
QUALIFY rank <= 5
