WITH bad_hours AS (
    SELECT province_code, date_trunc('hour', event_time) AS hour_start, count(*) AS messages,
           count(*) FILTER (NOT is_success) AS failures, sum(fee) FILTER (NOT is_success) AS fees,
           hour_start > lag(hour_start) OVER (PARTITION BY province_code ORDER BY hour_start) + INTERVAL 1 HOUR AS opens
    FROM archive_facts
    GROUP BY province_code, hour_start
    HAVING failures >= 3 AND 100 * failures >= 40 * messages
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY province_code ORDER BY hour_start) AS incident_no FROM bad_hours
)
SELECT province_code, min(hour_start) AS start_time, max(hour_start) + INTERVAL 1 HOUR AS end_time,
       sum(messages)::BIGINT AS message_count, sum(failures)::BIGINT AS fail_count,
       sum(fees)::DECIMAL(28, 2) AS failed_amount
FROM numbered
GROUP BY province_code, incident_no
