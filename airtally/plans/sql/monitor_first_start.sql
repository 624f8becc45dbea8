WITH skipped AS (
    SELECT topic, partition_id, max(record_offset) AS last_skipped
    FROM topup_log
    WHERE append_time < TIMESTAMPTZ '2024-03-29 00:00:00+00'
    GROUP BY topic, partition_id
)
SELECT day, count(*) AS order_count, count(*) FILTER (is_success) AS success_count,
       sum(amount)::DECIMAL(28, 2) AS amount, sum(latency_ms)::BIGINT AS latency_ms
FROM log_notifications LEFT JOIN skipped USING (topic, partition_id)
WHERE last_skipped IS NULL OR record_offset > last_skipped
GROUP BY day
