-- Common table expressions that every statement in this folder may use.
provinces AS (
    SELECT piece[1] AS province_code, arg_max(piece[2], line_no) AS province
    FROM (SELECT line_no, string_split(line_text, ' ') AS piece FROM province_lines)
    WHERE piece[1] <> '' AND piece[2] <> ''
    GROUP BY 1
),
-- Keys and values are reversed, so that the last of a repeated key is found first.
log_objects AS (
    SELECT *, list_reverse(json_keys(body)) AS keys,
           list_reverse(json_extract_string(body, '$.*')) AS texts
    FROM (
        SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
        FROM topup_log
    )
),
raw_messages AS NOT MATERIALIZED (
    SELECT 'log' AS origin, topic, partition_id, record_offset, payload, append_time,
           body IS NOT NULL AS is_readable,
           texts[list_position(keys, 'serviceName')] AS service_name,
           texts[list_position(keys, 'bussinessRst')] AS bussiness_rst,
           texts[list_position(keys, 'chargefee')] AS chargefee,
           texts[list_position(keys, 'provinceCode')] AS province_code,
           texts[list_position(keys, 'orderId')] AS order_id,
           texts[list_position(keys, 'requestId')] AS request_id,
           texts[list_position(keys, 'receiveNotifyTime')] AS receive_notify_time
    FROM log_objects
    UNION ALL BY NAME
    SELECT 'archive' AS origin, true AS is_readable, * FROM topup_archive
),
parsed_messages AS NOT MATERIALIZED (
    SELECT * REPLACE (make_timestamp(epoch_us(append_time)) AS append_time),
           strftime(make_timestamp(epoch_us(append_time)), '%Y%m%d') AS arrival_day,
           service_name = 'reChargeNotifyReq' AS is_notification,
           CASE WHEN regexp_full_match(chargefee, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(trim(chargefee) AS DECIMAL(18, 2)) END AS fee,
           CASE WHEN service_name = 'reChargeNotifyReq' AND regexp_matches(request_id, '^\d{17}')
                THEN try_strptime(request_id[:17], '%Y%m%d%H%M%S%g')
                WHEN service_name = 'sendRechargeReq' AND regexp_matches(request_id, '^\d{12}')
                THEN try_strptime(request_id[:12], '%Y%m%d%H%M') END AS event_time,
           CASE WHEN regexp_matches(receive_notify_time, '^\d{17}')
                THEN try_strptime(receive_notify_time[:17], '%Y%m%d%H%M%S%g') END AS completion_time
    FROM raw_messages
),
messages AS NOT MATERIALIZED (
    SELECT *, CASE WHEN NOT is_readable THEN 'bad_json'
                   WHEN service_name IS NULL THEN 'missing_service'
                   WHEN service_name NOT IN ('sendRechargeReq', 'reChargeNotifyReq') THEN 'ignored'
                   WHEN bussiness_rst IS NULL THEN 'missing_result'
                   WHEN fee IS NULL THEN 'bad_fee'
                   WHEN event_time IS NULL THEN 'bad_request_time'
                   WHEN is_notification AND completion_time IS NULL THEN 'bad_notify_time'
                   ELSE 'valid' END AS fate
    FROM parsed_messages
),
facts AS NOT MATERIALIZED (
    SELECT messages.*, coalesce(provinces.province, '未知省份') AS province,
           strftime(event_time, '%Y%m%d') AS day, strftime(event_time, '%H') AS hour,
           strftime(event_time, '%M') AS minute,
           bussiness_rst = '0000' AS is_success,
           CASE WHEN bussiness_rst = '0000' THEN fee ELSE 0 END AS amount,
           CASE WHEN bussiness_rst = '0000' AND is_notification
                THEN epoch_ms(completion_time) - epoch_ms(event_time) ELSE 0 END AS latency_ms
    FROM messages LEFT JOIN provinces USING (province_code)
    WHERE fate = 'valid'
),
log_messages AS (SELECT * FROM messages WHERE origin = 'log'),
log_facts AS (SELECT * FROM facts WHERE origin = 'log'),
log_requests AS (SELECT * FROM log_facts WHERE NOT is_notification),
log_notifications AS (SELECT * FROM log_facts WHERE is_notification),
archive_facts AS (SELECT * FROM facts WHERE origin = 'archive'),
archive_requests AS (SELECT * FROM archive_facts WHERE NOT is_notification),
archive_notifications AS (SELECT * FROM archive_facts WHERE is_notification),
-- What each notification adds to the counter store.
counter_increments AS (
    SELECT origin, topic, partition_id, record_offset,
           unnest(['A-', 'A-', 'A-', 'A-', 'B-', 'B-']) || day AS hash_key,
           unnest(['total', 'success', 'money', 'time', 'total-' || minute, 'success-' || minute]) AS hash_field,
           unnest([1, is_success::INT, amount, latency_ms, 1, is_success::INT]::DECIMAL(28, 2)[]) AS increment
    FROM facts
    WHERE is_notification
)
