SELECT group_id AS hash_key, topic || '-' || partition_id AS hash_field, next_offset AS counter_value
FROM offset_commits
QUALIFY row_number() OVER (PARTITION BY group_id, topic, partition_id ORDER BY saved_at DESC, next_offset DESC) = 1
