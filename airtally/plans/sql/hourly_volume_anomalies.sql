WITH counts AS (
    SELECT province_code, event_time::DATE AS date, hour, count(*) FILTER (is_success) AS successes
    FROM archive_requests
    GROUP BY province_code, date, hour
),
judged_days AS (
    SELECT date FROM counts GROUP BY date QUALIFY lag(date, 7) OVER (ORDER BY date) = date - 7
),
series AS (
    SELECT province_code, printf('%02d', unnest(range(24))) AS hour FROM (SELECT DISTINCT province_code FROM counts)
),
cells AS (
    SELECT *, unnest(range(8))::INT AS age FROM (SELECT *, unnest((SELECT list(date) FROM judged_days)) AS date FROM series)
)
SELECT c.province_code, strftime(c.date, '%Y%m%d') AS day, c.hour,
       max(coalesce(successes, 0)) FILTER (age = 0) AS success_count,
       (median(coalesce(successes, 0)) FILTER (age > 0))::BIGINT AS baseline,
       (mad(coalesce(successes, 0)) FILTER (age > 0))::BIGINT AS spread,
       abs(success_count - baseline) > 5 * greatest(spread, 1) AS is_anomaly
FROM cells c
LEFT JOIN counts n ON n.province_code IS NOT DISTINCT FROM c.province_code AND n.hour = c.hour AND n.date = c.date - c.age
GROUP BY c.province_code, c.date, c.hour
