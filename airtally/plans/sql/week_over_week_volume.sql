WITH daily AS (
    SELECT day, event_time::DATE AS date, province_code, count(*) FILTER (is_success) AS success_count,
           sum(amount)::DECIMAL(28, 2) AS amount
    FROM facts
    WHERE is_notification
    GROUP BY day, date, province_code
)
SELECT d.day, d.province_code, d.success_count, d.amount, p.success_count AS prior_success_count,
       p.amount AS prior_amount, d.amount::DOUBLE / nullif(p.amount, 0)::DOUBLE AS amount_ratio
FROM daily d LEFT JOIN daily p ON p.date = d.date - 7 AND p.province_code IS NOT DISTINCT FROM d.province_code
