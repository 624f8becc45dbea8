WITH worst AS (
    SELECT day, province AS worst_province
    FROM archive_requests
    GROUP BY day, province_code, province
    QUALIFY row_number() OVER (
        PARTITION BY day ORDER BY count(*) FILTER (NOT is_success) DESC, province_code NULLS FIRST
    ) = 1
)
SELECT day, count(*) FILTER (is_notification) AS order_count,
       count(*) FILTER (is_notification AND NOT is_success) AS fail_count,
       sum(if(is_notification, amount, 0))::DECIMAL(28, 2) AS amount, sum(latency_ms)::BIGINT AS latency_ms,
       count(DISTINCT [province, hour]) FILTER (is_notification) AS failure_rows,
       count(*) FILTER (NOT is_notification AND is_success) AS request_success_count,
       sum(if(is_notification, 0, amount))::DECIMAL(28, 2) AS request_amount,
       count(DISTINCT [province_code, hour, minute]) FILTER (NOT is_notification) AS minute_rows,
       count(DISTINCT [province_code, hour]) FILTER (NOT is_notification) AS hour_rows,
       worst_province
FROM archive_facts LEFT JOIN worst USING (day)
GROUP BY day, worst_province
