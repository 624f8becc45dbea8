WITH numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY bussiness_rst, chargefee, province_code, order_id, request_id, receive_notify_time
           ) AS copy_no
    FROM archive_notifications
)
SELECT day, count(*) AS reported_count, sum(amount)::DECIMAL(28, 2) AS reported_amount,
       count(*) FILTER (copy_no = 1) AS distinct_count,
       (sum(amount) FILTER (copy_no = 1))::DECIMAL(28, 2) AS distinct_amount,
       count(DISTINCT order_id) AS distinct_orders, max(copy_no) AS most_copies
FROM numbered
GROUP BY day
