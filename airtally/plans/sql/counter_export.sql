SELECT hash_key, hash_field, sum(increment)::DECIMAL(28, 2) AS counter_value
FROM counter_increments
GROUP BY hash_key, hash_field
