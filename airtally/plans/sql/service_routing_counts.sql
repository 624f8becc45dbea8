SELECT arrival_day, service_name, count(*) AS record_count,
       count(*) FILTER (fate = 'valid') AS valid_count,
       count(*) FILTER (fate = 'ignored') AS ignored_count,
       count(*) FILTER (fate NOT IN ('valid', 'ignored')) AS rejected_count
FROM log_messages
GROUP BY arrival_day, service_name
