SELECT topic, partition_id, record_offset, append_time, is_readable, service_name, bussiness_rst, chargefee,
       province_code, order_id, request_id, receive_notify_time
FROM log_messages
