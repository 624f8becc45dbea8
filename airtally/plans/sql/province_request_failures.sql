SELECT province_code, province, count(*) AS order_count, count(*) FILTER (NOT is_success) AS fail_count,
       fail_count / order_count AS fail_rate
FROM log_requests
GROUP BY province_code, province
