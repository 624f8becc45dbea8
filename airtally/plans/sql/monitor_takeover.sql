WITH ends AS (
    SELECT topic, partition_id,
           coalesce(max(record_offset + 1) FILTER (append_time < TIMESTAMPTZ '2024-03-29 02:00:00+00'),
                    min(record_offset)) AS at_start,
           coalesce(max(record_offset + 1) FILTER (append_time < TIMESTAMPTZ '2024-03-29 02:05:00+00'),
                    min(record_offset)) AS at_handover,
           max(record_offset + 1) AS at_last
    FROM topup_log
    GROUP BY topic, partition_id
)
SELECT 'monitor' AS hash_key, topic || '-' || partition_id AS hash_field,
       at_handover::DECIMAL(28, 2) AS handover_value, at_last::DECIMAL(28, 2) AS final_value
FROM ends
UNION ALL
SELECT hash_key, hash_field, (sum(increment) FILTER (record_offset < at_handover))::DECIMAL(28, 2),
       sum(increment)::DECIMAL(28, 2)
FROM counter_increments JOIN ends USING (topic, partition_id)
WHERE record_offset >= at_start AND hash_key LIKE 'A-%'
GROUP BY hash_key, hash_field
