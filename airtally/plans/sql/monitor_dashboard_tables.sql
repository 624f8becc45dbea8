SELECT table_name, date, hour, province, total, fail_count, fail_num, success_rate, rank::INT AS rank, count,
       money::DECIMAL(28, 2) AS money
FROM (
    SELECT 'api_general_province' AS table_name, day AS date, hour, province,
           count(*) FILTER (NOT is_success) AS fail_count
    FROM log_notifications GROUP BY day, hour, province
    UNION ALL BY NAME
    SELECT 'api_realtime_hour' AS table_name, day AS date, hour, count(*) FILTER (is_success) AS count,
           sum(amount) AS money
    FROM log_notifications GROUP BY day, hour
    UNION ALL BY NAME
    SELECT 'api_general_top' AS table_name, province, count(*) AS total, count(*) FILTER (is_success) AS fail_num,
           fail_num / total AS success_rate, row_number() OVER (ORDER BY total DESC, province_code NULLS FIRST) AS rank
    FROM log_notifications GROUP BY province_code, province QUALIFY rank <= 10
    UNION ALL BY NAME
    SELECT 'api_failProvince' AS table_name, province, count(*) FILTER (NOT is_success) AS fail_count
    FROM log_requests GROUP BY province_code, province
    QUALIFY row_number() OVER (ORDER BY fail_count DESC, province_code NULLS FIRST) <= 3
    UNION ALL BY NAME
    SELECT 'api_minuteCount' AS table_name, concat_ws('-', day, hour, minute) AS date, province,
           count(*) FILTER (is_success) AS count, sum(amount) AS money
    FROM log_requests GROUP BY province_code, province, day, hour, minute
    UNION ALL BY NAME
    SELECT 'api_hourCount' AS table_name, concat_ws('-', day, hour) AS date, province,
           count(*) FILTER (is_success) AS count, sum(amount) AS money
    FROM log_requests GROUP BY province_code, province, day, hour
)
