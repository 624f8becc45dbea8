WITH charges AS (
    SELECT order_id, request_id, max(fee) AS fee, row_number() OVER (PARTITION BY order_id ORDER BY request_id) AS charge_no
    FROM facts
    WHERE is_notification AND is_success AND order_id IS NOT NULL
    GROUP BY order_id, request_id
)
SELECT order_id, count(*) AS charge_count, min(request_id) AS first_request_id, max(request_id) AS last_request_id,
       sum(fee)::DECIMAL(28, 2) AS charged_amount, (sum(fee) FILTER (charge_no > 1))::DECIMAL(28, 2) AS excess_amount
FROM charges
GROUP BY order_id
HAVING charge_count >= 2
