WITH ends AS (
    SELECT topic, partition_id, append_time,
           max(max(record_offset)) OVER (PARTITION BY topic, partition_id ORDER BY append_time) + 1 AS end_offset
    FROM topup_log
    GROUP BY topic, partition_id, append_time
)
SELECT c.group_id, c.topic, c.partition_id, c.next_offset, make_timestamp(epoch_us(c.saved_at)) AS saved_at,
       e.end_offset, greatest(e.end_offset - c.next_offset, 0) AS offset_lag
FROM (SELECT DISTINCT * FROM offset_commits) c
ASOF LEFT JOIN ends e ON c.topic = e.topic AND c.partition_id = e.partition_id AND c.saved_at >= e.append_time
