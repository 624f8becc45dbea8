WITH attempts AS (
    SELECT order_id, request_id, bool_or(is_notification AND is_success) AS is_paid
    FROM archive_facts
    WHERE order_id IS NOT NULL
    GROUP BY order_id, request_id
),
histories AS (
    SELECT min(request_id)[:8] AS day, list(is_paid ORDER BY request_id) AS paid FROM attempts GROUP BY order_id
)
SELECT day, count(*) AS order_count, sum(len(paid))::BIGINT AS attempt_count,
       count(*) FILTER (paid[1]) AS first_try_count,
       count(*) FILTER (list_position(paid, true) > 1) AS recovered_count,
       count(*) FILTER (NOT list_contains(paid, true)) AS lost_count
FROM histories
GROUP BY day
