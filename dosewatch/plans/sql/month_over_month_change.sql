WITH s AS (SELECT *, lower(rtrim(admission_ward)) AS k FROM {{include:spell_compliance_summary}} WHERE NOT is_total)
SELECT a.month, a.admission_ward, a.on_time_rate, p.on_time_rate AS previous_rate,
  a.on_time_rate - p.on_time_rate AS rate_change, a.total - coalesce(p.total, 0) AS total_change
FROM s a LEFT JOIN s p ON a.k IS NOT DISTINCT FROM p.k AND p.month = a.month - INTERVAL 1 MONTH
