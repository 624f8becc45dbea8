SELECT order_id, request_id, bussiness_rst AS result_code,
       CASE WHEN is_notification AND is_success THEN 'completed' WHEN is_notification THEN 'failed'
            WHEN is_success THEN 'pending' ELSE 'refused' END AS state,
       min(append_time) OVER (PARTITION BY order_id) AS first_seen,
       max(append_time) OVER (PARTITION BY order_id) AS last_seen
FROM facts
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY request_id DESC, is_notification DESC, append_time DESC, bussiness_rst
) = 1
