SELECT province_code, province, strftime(event_time, '%Y%m%d-%H') AS bucket,
       count(*) FILTER (is_success) AS success_count, sum(amount)::DECIMAL(28, 2) AS amount
FROM log_requests
GROUP BY province_code, province, bucket
