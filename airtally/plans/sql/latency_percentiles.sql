SELECT day, province_code, n AS success_count, sorted[1] AS min_ms, sorted[ceil(50 * n / 100)::BIGINT] AS p50_ms,
       sorted[ceil(95 * n / 100)::BIGINT] AS p95_ms, sorted[ceil(99 * n / 100)::BIGINT] AS p99_ms, sorted[n] AS max_ms
FROM (
    SELECT day, province_code, count(*) AS n, list(latency_ms ORDER BY latency_ms) AS sorted
    FROM archive_notifications
    WHERE is_success
    GROUP BY day, province_code
)
