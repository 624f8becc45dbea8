SELECT 'monitor' AS group_id, topic, partition_id, min(record_offset) AS first_offset,
       max(record_offset) + 1 AS next_offset, count(*) AS record_count
FROM topup_log
GROUP BY topic, partition_id
