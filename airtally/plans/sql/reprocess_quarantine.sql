WITH agreed AS (
    SELECT order_id, request_id, min(fee) AS new_fee FROM facts GROUP BY ALL HAVING count(DISTINCT fee) = 1
),
counted AS (
    SELECT day, service_name, amount, false AS is_released FROM log_facts
    UNION ALL
    SELECT request_id[:8], service_name, if(bussiness_rst = '0000', new_fee, 0), true
    FROM log_messages JOIN agreed USING (order_id, request_id)
    WHERE fate = 'bad_fee' AND event_time IS NOT NULL AND (completion_time IS NOT NULL OR NOT is_notification)
)
SELECT day, service_name, count(*) AS message_count, sum(amount)::DECIMAL(28, 2) AS amount,
       count(*) FILTER (is_released) AS released_count,
       sum(if(is_released, amount, 0))::DECIMAL(28, 2) AS released_amount
FROM counted
GROUP BY day, service_name
