WITH banded AS (
    SELECT service_name, (epoch_us(append_time) - epoch_us(date_trunc('minute', event_time))) / 60e6 AS minutes_late,
           CASE WHEN minutes_late < 0 THEN 'early' WHEN minutes_late < 1 THEN 'under_1m'
                WHEN minutes_late < 2 THEN 'under_2m' WHEN minutes_late < 10 THEN 'under_10m'
                WHEN minutes_late < 60 THEN 'under_1h' WHEN minutes_late < 1440 THEN 'under_1d'
                ELSE 'later' END AS band
    FROM archive_facts
)
SELECT service_name, band, count(*) AS message_count,
       sum(count(*)) OVER (PARTITION BY service_name ORDER BY min(minutes_late))
           / sum(count(*)) OVER (PARTITION BY service_name) AS cumulative_share
FROM banded
GROUP BY service_name, band
