WITH entries AS (
    SELECT texts[list_position(keys, 'serviceName')] AS service_name, keys,
           make_timestamp(epoch_us(append_time)) AS seen,
           unnest(keys) AS json_key, generate_subscripts(keys, 1) AS place,
           unnest(list_reverse(json_type(body, '$.*'))) AS type_name
    FROM log_objects
)
SELECT service_name, json_key,
       CASE WHEN type_name = 'VARCHAR' THEN 'string'
            WHEN type_name IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(type_name)
            ELSE 'number' END AS json_type,
       count(*) AS message_count, min(seen) AS first_seen, max(seen) AS last_seen
FROM entries
WHERE place = list_position(keys, json_key)
GROUP BY ALL
