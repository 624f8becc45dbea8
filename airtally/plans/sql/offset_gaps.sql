SELECT topic, partition_id, record_offset + 1 AS first_missing,
       lead(record_offset) OVER in_order - 1 AS last_missing,
       lead(record_offset) OVER in_order - record_offset - 1 AS missing_count,
       make_timestamp(epoch_us(append_time)) AS time_before,
       make_timestamp(epoch_us(lead(append_time) OVER in_order)) AS time_after
FROM topup_log
WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY record_offset)
QUALIFY missing_count > 0
