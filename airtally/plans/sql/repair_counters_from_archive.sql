WITH recomputed AS (
    SELECT hash_key, hash_field, sum(increment) AS repaired
    FROM counter_increments
    WHERE origin = 'archive'
    GROUP BY hash_key, hash_field
),
store AS (
    SELECT * FROM recomputed
    UNION ALL
    SELECT hash_key, hash_field, counter_value FROM counter_hashes ANTI JOIN recomputed USING (hash_key)
)
SELECT hash_key, hash_field, counter_value::DECIMAL(28, 2) AS old_value, repaired::DECIMAL(28, 2) AS new_value,
       CASE WHEN old_value IS NULL THEN 'inserted' WHEN new_value IS NULL THEN 'deleted'
            WHEN old_value <> new_value THEN 'updated' ELSE 'kept' END AS merge_action
FROM counter_hashes FULL JOIN store USING (hash_key, hash_field)
