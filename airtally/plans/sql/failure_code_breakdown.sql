SELECT service_name, province, bussiness_rst AS result_code, count(*) AS fail_count,
       sum(fee)::DECIMAL(28, 2) AS failed_amount, (row_number() OVER ranked)::INT AS rank,
       sum(count(*)) OVER ranked / sum(count(*)) OVER (PARTITION BY service_name, province) AS cumulative_share
FROM log_facts
WHERE NOT is_success
GROUP BY service_name, province, bussiness_rst
WINDOW ranked AS (PARTITION BY service_name, province ORDER BY count(*) DESC, bussiness_rst)
