WITH failures AS (
    SELECT order_id, request_id, append_time,
           append_time > lag(append_time) OVER (PARTITION BY order_id ORDER BY append_time) + INTERVAL 10 MINUTES AS opens
    FROM log_facts
    WHERE order_id IS NOT NULL AND NOT is_success
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY order_id ORDER BY append_time) AS burst_no FROM failures
)
SELECT order_id, min(append_time) AS first_time, max(append_time) AS last_time, count(*) AS fail_count,
       count(DISTINCT request_id) AS attempt_count
FROM numbered
GROUP BY order_id, burst_no
HAVING fail_count >= 3
