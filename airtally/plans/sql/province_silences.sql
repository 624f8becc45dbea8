SELECT province_code, province, event_time + INTERVAL 1 MINUTE AS silence_start,
       lead(event_time) OVER (PARTITION BY province_code ORDER BY event_time) AS silence_end,
       date_diff('minute', silence_start, silence_end) AS silent_minutes
FROM archive_requests SEMI JOIN provinces USING (province_code)
QUALIFY silent_minutes >= 60
