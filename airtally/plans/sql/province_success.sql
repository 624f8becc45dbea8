SELECT province_code, province, count(*) AS order_count, count(*) FILTER (is_success) AS success_count,
       success_count / order_count AS success_rate,
       floor(10 * success_count / order_count + 0.5) / 10 AS success_rate_1dp
FROM log_notifications
GROUP BY province_code, province
