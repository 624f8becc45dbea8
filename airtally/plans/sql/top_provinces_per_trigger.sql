SELECT time_bucket(INTERVAL 3 SECONDS, append_time, TIMESTAMP '1970-01-01') AS trigger_start, province_code, province,
       count(*) AS order_count, count(*) FILTER (is_success) AS success_count,
       success_count / order_count AS success_rate,
       floor(10 * success_count / order_count + 0.5) / 10 AS success_rate_1dp,
       row_number() OVER (PARTITION BY trigger_start ORDER BY order_count DESC, province_code NULLS FIRST)::INT AS rank
FROM log_notifications
GROUP BY trigger_start, province_code, province
QUALIFY rank <= 10
