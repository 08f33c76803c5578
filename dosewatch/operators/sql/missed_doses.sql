-- Every due dose with each earlier ward move, of which the latest counts.
WITH d AS (
  SELECT a.administration_id, o.spell_id, a.due_at, lower(rtrim(a.outcome)) AS outcome
  FROM {{include:newest_administrations}} a JOIN {{include:newest_orders}} o ON o.order_id = a.order_id
  WHERE a.due_at IS NOT NULL AND lower(rtrim(a.outcome)) IS DISTINCT FROM 'entered in error'
),
held AS (
  SELECT d.*, m.ward FROM d LEFT JOIN ward_moves m ON m.spell_id = d.spell_id AND m.entered_at <= d.due_at
  QUALIFY row_number() OVER (PARTITION BY d.administration_id ORDER BY m.entered_at DESC NULLS LAST, m.move_id DESC) = 1
)
SELECT date_trunc('month', due_at) AS month, min(ward) AS ward, count(*) AS due,
  count(*) FILTER (WHERE outcome = 'given') AS given, count(*) FILTER (WHERE outcome IS DISTINCT FROM 'given') AS missed,
  count(*) FILTER (WHERE outcome IS DISTINCT FROM 'given') / CAST(count(*) AS DOUBLE) AS missed_rate
FROM held GROUP BY date_trunc('month', due_at), lower(rtrim(ward))
