WITH d AS (SELECT DISTINCT * FROM med_orders),
n AS (SELECT order_id, count(DISTINCT updated_at) AS versions, max(updated_at) AS newest FROM d GROUP BY order_id)
SELECT d.*, n.versions FROM d JOIN n ON n.order_id = d.order_id AND d.updated_at = n.newest
