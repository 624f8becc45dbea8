SELECT province, fee, count(*) AS order_count, count(*) FILTER (is_success) AS success_count,
       sum(amount)::DECIMAL(28, 2) AS amount, count(*) / sum(count(*)) OVER (PARTITION BY province) AS order_share
FROM archive_notifications
GROUP BY province, fee
