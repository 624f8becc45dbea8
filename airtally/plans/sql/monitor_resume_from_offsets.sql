WITH positions AS (
    SELECT topic, partition_id, next_offset
    FROM offset_commits
    WHERE group_id = 'monitor'
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY saved_at DESC, next_offset DESC) = 1
),
parts AS (
    SELECT hash_key, hash_field, increment
    FROM counter_increments JOIN positions USING (topic, partition_id)
    WHERE record_offset >= next_offset
    UNION ALL
    SELECT hash_key, hash_field, counter_value FROM counter_hashes
)
SELECT hash_key, hash_field, sum(increment)::DECIMAL(28, 2) AS counter_value
FROM parts
GROUP BY hash_key, hash_field
