WITH o AS (
  SELECT spell_id, ordered_at FROM med_orders
  WHERE ordered_at IS NOT NULL
    AND (lower(rtrim(drug)) LIKE '%daltep%' OR lower(rtrim(drug)) LIKE '%fondaparinux%' OR lower(rtrim(drug)) = 'heparin')
),
r AS (
  SELECT r.*, EXISTS (SELECT 1 FROM o WHERE o.spell_id = r.spell_id
                      AND date_diff('hour', r.admitted_at, o.ordered_at) <= 14) AS placed
  FROM {{include:spell_first_dose}} r
)
SELECT month, min(admission_ward) AS admission_ward, count(*) AS rows,
  count(*) FILTER (WHERE placed) AS ordered_on_time,
  CAST(count(*) FILTER (WHERE placed) AS DOUBLE) / NULLIF(count(*), 0) AS ordered_rate
FROM r GROUP BY month, lower(rtrim(admission_ward))
