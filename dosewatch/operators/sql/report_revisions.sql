-- The same summary twice, once over only the answers and orders known when each month was reported.
WITH c AS (SELECT DISTINCT spell_id, date_trunc('month', admitted_at) + INTERVAL 1 MONTH AS reported_at FROM spells),
a AS (SELECT a.* FROM form_answers a JOIN c ON c.spell_id = a.spell_id WHERE a.updated_at < c.reported_at),
o AS (SELECT o.* FROM med_orders o JOIN c ON c.spell_id = o.spell_id WHERE o.updated_at < c.reported_at),
f AS (
  WITH form_answers AS (SELECT * FROM a), med_orders AS (SELECT * FROM o)
  SELECT *, lower(rtrim(admission_ward)) AS k FROM {{include:spell_compliance_summary}}
),
n AS (SELECT *, lower(rtrim(admission_ward)) AS k FROM {{include:spell_compliance_summary}})
SELECT coalesce(f.month, n.month) AS month, least(f.admission_ward, n.admission_ward) AS admission_ward,
  coalesce(f.is_total, n.is_total) AS is_total,
  coalesce(f.total, 0) AS total_first, coalesce(n.total, 0) AS total_now,
  coalesce(f.administered, 0) AS administered_first, coalesce(n.administered, 0) AS administered_now,
  coalesce(f.late, 0) AS late_first, coalesce(n.late, 0) AS late_now,
  f.on_time_rate AS on_time_rate_first, n.on_time_rate AS on_time_rate_now
FROM f FULL JOIN n ON f.month = n.month AND f.is_total = n.is_total AND f.k IS NOT DISTINCT FROM n.k
