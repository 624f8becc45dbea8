WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM log_facts
)
SELECT window_start, window_start + INTERVAL 60 MINUTES AS window_end, province_code, province,
       count(*) AS message_count, count(*) FILTER (NOT is_success) AS fail_count,
       fail_count / message_count AS fail_rate
FROM windowed
GROUP BY window_start, province_code, province
HAVING fail_count >= 3 AND 100 * fail_count >= 40 * message_count
