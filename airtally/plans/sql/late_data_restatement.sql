SELECT day, province_code, count(*) FILTER (arrival_day <= day) AS closed_order_count,
       sum(if(arrival_day <= day, amount, 0))::DECIMAL(28, 2) AS closed_amount,
       count(*) AS final_order_count, sum(amount)::DECIMAL(28, 2) AS final_amount, max(append_time) AS last_arrival
FROM log_notifications
GROUP BY day, province_code
HAVING max(arrival_day) > day
