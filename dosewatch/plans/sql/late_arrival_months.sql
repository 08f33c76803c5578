WITH e AS (
  SELECT 'spells' AS table_name, admitted_at AS event_at, updated_at FROM spells
  UNION ALL SELECT 'form_answers', answered_at, updated_at FROM form_answers
  UNION ALL SELECT 'med_orders', ordered_at, updated_at FROM med_orders
  UNION ALL SELECT 'ward_moves', entered_at, updated_at FROM ward_moves
),
m AS (SELECT table_name, date_trunc('month', event_at) AS month, updated_at FROM e WHERE event_at IS NOT NULL),
g AS (
  SELECT table_name, month, count(*) AS rows, count(*) FILTER (WHERE updated_at >= month + INTERVAL 1 MONTH) AS late_rows,
    max(updated_at) FILTER (WHERE updated_at >= month + INTERVAL 1 MONTH) AS last_arrival
  FROM m GROUP BY table_name, month
)
SELECT *, CAST(coalesce(date_diff('month', month, last_arrival), 0) AS INTEGER) AS months_back FROM g
