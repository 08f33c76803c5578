WITH o AS (
  SELECT DISTINCT order_id, updated_at, spell_id, dose_at FROM {{include:order_dose_times}}
  WHERE lower(rtrim(drug)) LIKE '%daltep%' OR lower(rtrim(drug)) LIKE '%fondaparinux%' OR lower(rtrim(drug)) = 'heparin'
),
t AS (
  SELECT spell_id, count(*) FILTER (WHERE dose_at IS NOT NULL) AS readable_orders,
    count(*) FILTER (WHERE dose_at IS NULL) AS unreadable_orders, min(dose_at) AS earliest_readable_at
  FROM o GROUP BY spell_id
)
SELECT r.spell_id, r.admission_ward, r.month, t.readable_orders, t.unreadable_orders, t.earliest_readable_at,
  CAST(date_diff('hour', r.admitted_at, t.earliest_readable_at) AS INTEGER) AS hours_if_read
FROM {{include:spell_first_dose}} r JOIN t ON t.spell_id = r.spell_id
WHERE r.first_dose_at IS NULL AND t.readable_orders > 0
