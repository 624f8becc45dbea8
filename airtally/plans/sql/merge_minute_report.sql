WITH sides AS (
    SELECT province, minute_label, success_count, amount, true AS is_stored FROM minute_report_rows
    UNION ALL
    SELECT province, strftime(event_time, '%Y%m%d-%H-%M'), is_success::INT, amount, false FROM log_requests
)
SELECT province, minute_label, sum(success_count)::BIGINT AS success_count, sum(amount)::DECIMAL(28, 2) AS amount,
       CASE WHEN bool_and(is_stored) THEN 'kept' WHEN bool_or(is_stored) THEN 'updated' ELSE 'inserted' END AS merge_action
FROM sides
GROUP BY province, minute_label
