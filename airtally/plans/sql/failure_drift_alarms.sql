WITH RECURSIVE hours AS MATERIALIZED (
    SELECT province_code, day, hour, count(*) AS request_count, count(*) FILTER (NOT is_success) AS fail_count,
           row_number() OVER (PARTITION BY province_code ORDER BY day, hour) AS step
    FROM archive_requests
    GROUP BY province_code, day, hour
),
scored AS (
    SELECT *, greatest(0, 5 * fail_count - request_count) AS score FROM hours WHERE step = 1
    UNION ALL
    SELECT h.*, greatest(0, if(s.score >= 10, 0, s.score) + 5 * h.fail_count - h.request_count)
    FROM scored s JOIN hours h ON h.province_code IS NOT DISTINCT FROM s.province_code AND h.step = s.step + 1
)
SELECT province_code, day, hour, request_count, fail_count, score, score >= 10 AS is_alarm
FROM scored
