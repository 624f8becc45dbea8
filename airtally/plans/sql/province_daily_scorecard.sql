SELECT day, province_code, province, count(*) FILTER (NOT is_notification) AS request_count,
       count(*) FILTER (NOT is_notification AND NOT is_success) AS refused_count,
       count(*) FILTER (is_notification) AS notification_count,
       count(*) FILTER (is_notification AND is_success) AS success_count,
       sum(takings)::DECIMAL(28, 2) AS amount,
       success_count / nullif(request_count, 0) AS completion_rate,
       avg(latency_ms) FILTER (is_notification AND is_success) AS mean_latency_ms,
       sum(takings)::DOUBLE / nullif(sum(sum(takings)) OVER (PARTITION BY day), 0)::DOUBLE AS amount_share
FROM (SELECT *, if(is_notification, amount, 0) AS takings FROM log_facts)
GROUP BY day, province_code, province
