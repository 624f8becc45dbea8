SELECT topic, partition_id, record_offset, day, hour, minute, event_time, province_code, order_id, is_success,
       amount, latency_ms
FROM log_notifications
