WITH grid AS (
    SELECT day, printf('%02d', n // 60) AS hour, printf('%02d', n % 60) AS minute
    FROM (SELECT day, unnest(range(1440)) AS n FROM (SELECT DISTINCT day FROM log_notifications))
)
SELECT day, hour, minute, count(is_success) AS order_count,
       (sum(count(is_success)) OVER (so_far ROWS 14 PRECEDING))::BIGINT AS trailing_order_count,
       (sum(count(is_success)) OVER so_far)::BIGINT AS running_order_count,
       (sum(count(*) FILTER (is_success)) OVER so_far)::BIGINT AS running_success_count,
       coalesce(sum(sum(amount)) OVER so_far, 0)::DECIMAL(28, 2) AS running_amount
FROM grid LEFT JOIN log_notifications USING (day, hour, minute)
GROUP BY day, hour, minute
WINDOW so_far AS (PARTITION BY day ORDER BY hour, minute)
