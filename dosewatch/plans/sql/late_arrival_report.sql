SELECT 'form_answers' AS table_name, CAST(updated_at AS DATE) AS arrival_date,
  count(*) AS rows,
  count(*) FILTER (WHERE updated_at > answered_at + INTERVAL 24 HOURS) AS late_rows,
  count(*) FILTER (WHERE answered_at IS NULL) AS untimed_rows
FROM form_answers
GROUP BY 1, 2
UNION ALL
SELECT 'med_orders', CAST(updated_at AS DATE),
  count(*),
  count(*) FILTER (WHERE updated_at > ordered_at + INTERVAL 24 HOURS),
  count(*) FILTER (WHERE ordered_at IS NULL)
FROM med_orders
GROUP BY 1, 2
