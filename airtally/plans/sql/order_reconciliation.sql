SELECT order_id, request_id, count(*) FILTER (NOT is_notification) AS request_count,
       count(*) FILTER (is_notification) AS notification_count,
       max(fee) FILTER (is_success AND NOT is_notification) AS requested_fee,
       max(fee) FILTER (is_success AND is_notification) AS notified_fee,
       CASE WHEN request_count = 0 THEN 'no_request'
            WHEN coalesce(requested_fee, notified_fee) IS NULL THEN 'refused'
            WHEN requested_fee IS NULL THEN 'paid_though_refused'
            WHEN notification_count = 0 THEN 'no_notification'
            WHEN notified_fee IS NULL THEN 'failed'
            WHEN requested_fee <> notified_fee THEN 'fee_mismatch'
            ELSE 'completed' END AS status
FROM facts
WHERE order_id IS NOT NULL
GROUP BY order_id, request_id
