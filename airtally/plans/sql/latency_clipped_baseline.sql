WITH RECURSIVE steps AS (
    SELECT province_code, count(*) AS success_count, list(latency_ms) AS kept,
           avg(latency_ms) AS mean_ms, stddev_pop(latency_ms) AS stddev_ms
    FROM archive_notifications
    WHERE is_success
    GROUP BY province_code
    UNION ALL
    SELECT province_code, success_count, still_kept, list_avg(still_kept), list_stddev_pop(still_kept)
    FROM (SELECT *, list_filter(kept, lambda x: abs(x - mean_ms) <= 3 * stddev_ms) AS still_kept FROM steps)
    WHERE len(still_kept) < len(kept)
)
SELECT province_code, success_count, len(kept) AS kept_count, mean_ms, stddev_ms,
       list_min(kept) AS min_ms, list_max(kept) AS max_ms
FROM steps
QUALIFY row_number() OVER (PARTITION BY province_code ORDER BY len(kept)) = 1
