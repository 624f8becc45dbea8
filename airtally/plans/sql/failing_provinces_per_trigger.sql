SELECT time_bucket(INTERVAL 3 SECONDS, append_time, TIMESTAMP '1970-01-01') AS trigger_start, province_code, province,
       count(*) FILTER (NOT is_success) AS fail_count,
       row_number() OVER (PARTITION BY trigger_start ORDER BY fail_count DESC, province_code NULLS FIRST)::INT AS rank
FROM log_requests
GROUP BY trigger_start, province_code, province
QUALIFY rank <= 3
