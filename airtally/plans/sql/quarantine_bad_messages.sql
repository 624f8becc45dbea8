SELECT topic, partition_id, record_offset, payload, fate AS reason
FROM log_messages
WHERE fate NOT IN ('valid', 'ignored')
