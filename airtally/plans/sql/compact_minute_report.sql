SELECT province, minute_label, sum(success_count)::BIGINT AS success_count, sum(amount)::DECIMAL(28, 2) AS amount,
       count(*) AS row_count
FROM minute_report_rows
GROUP BY province, minute_label
