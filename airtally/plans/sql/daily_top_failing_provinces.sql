SELECT day, province_code, province, count(*) AS order_count, count(*) FILTER (NOT is_success) AS fail_count,
       fail_count / order_count AS fail_rate,
       row_number() OVER (PARTITION BY day ORDER BY fail_count DESC, province_code NULLS FIRST)::INT AS rank
FROM log_requests
GROUP BY day, province_code, province
QUALIFY rank <= 3
