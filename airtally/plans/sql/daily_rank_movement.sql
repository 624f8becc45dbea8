WITH RECURSIVE ranked AS MATERIALIZED (
    SELECT day, event_time::DATE AS date, province_code, province, count(*) AS order_count,
           row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, province_code NULLS FIRST)::INT AS rank
    FROM archive_notifications
    GROUP BY day, date, province_code, province
),
leaders AS MATERIALIZED (
    SELECT r.*, p.rank AS previous_rank
    FROM ranked r LEFT JOIN ranked p ON p.date = r.date - 1 AND p.province_code IS NOT DISTINCT FROM r.province_code
    WHERE r.rank <= 10
),
streaks AS (
    SELECT *, 1 AS streak_days FROM leaders WHERE previous_rank IS NULL OR previous_rank > 10
    UNION ALL
    SELECT l.*, s.streak_days + 1
    FROM streaks s JOIN leaders l ON l.date = s.date + 1 AND l.province_code IS NOT DISTINCT FROM s.province_code
)
SELECT day, province_code, province, order_count, rank, previous_rank, streak_days
FROM streaks
