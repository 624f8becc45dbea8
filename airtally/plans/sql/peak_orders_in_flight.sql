WITH steps AS (
    SELECT province_code, day, hour, unnest([event_time, completion_time]) AS moment, unnest([1, -1]) AS step
    FROM archive_notifications
    WHERE completion_time > event_time
),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY province_code ORDER BY moment)::BIGINT AS in_flight FROM steps
)
SELECT province_code, day, hour, count(*) AS started_count, max(in_flight) AS peak_in_flight,
       first(moment ORDER BY in_flight DESC, moment) AS peak_time
FROM levels
WHERE step = 1
GROUP BY province_code, day, hour
