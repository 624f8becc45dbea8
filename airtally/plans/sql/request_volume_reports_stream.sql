WITH bucketed AS (
    SELECT *, unnest(['minute', 'hour']) AS grain,
           unnest([strftime(event_time, '%Y%m%d-%H-%M'), strftime(event_time, '%Y%m%d-%H')]) AS bucket
    FROM log_requests
)
SELECT grain, province, bucket, count(*) FILTER (is_success) AS success_count, sum(amount)::DECIMAL(28, 2) AS amount
FROM bucketed
GROUP BY grain, province, bucket
