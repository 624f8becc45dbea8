WITH distinct_rows AS (
    SELECT arrival_day, count(*) AS copies, bool_and(origin = 'log') AS is_added
    FROM messages
    WHERE is_readable
    GROUP BY arrival_day, append_time, service_name, bussiness_rst, chargefee, province_code, order_id, request_id,
             receive_notify_time
)
SELECT arrival_day, count(*) AS row_count, count(*) FILTER (is_added) AS added_count,
       sum(copies - 1)::BIGINT AS dropped_count
FROM distinct_rows
GROUP BY arrival_day
