SELECT day, province_code, province, count(*) AS order_count, count(*) FILTER (is_success) AS success_count,
       success_count / order_count AS success_rate,
       row_number() OVER (PARTITION BY day ORDER BY order_count DESC, province_code NULLS FIRST)::INT AS rank
FROM log_notifications
GROUP BY day, province_code, province
QUALIFY rank <= 10
