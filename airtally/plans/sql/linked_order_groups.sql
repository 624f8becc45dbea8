WITH RECURSIVE attempts AS (
    SELECT DISTINCT order_id, request_id FROM archive_facts WHERE order_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.order_id, b.order_id AS partner
    FROM attempts a JOIN attempts b ON a.request_id = b.request_id AND a.order_id <> b.order_id
),
reachable AS (
    SELECT order_id, partner FROM links
    UNION
    SELECT r.order_id, l.partner FROM reachable r JOIN links l ON l.order_id = r.partner
),
members AS (
    SELECT order_id, min(partner) AS root_order_id FROM reachable GROUP BY order_id
),
sizes AS (
    SELECT root_order_id, count(DISTINCT order_id) AS group_size, count(DISTINCT request_id) AS attempt_count
    FROM members JOIN attempts USING (order_id)
    GROUP BY root_order_id
)
SELECT order_id, root_order_id, group_size, attempt_count
FROM members JOIN sizes USING (root_order_id)
