WITH s AS (SELECT *, lower(rtrim(admission_ward)) AS k FROM {{include:spell_compliance_summary}}),
x AS (SELECT *, lower(rtrim(admission_ward)) AS k FROM {{include:spell_compliance_summary|dose_col=dose_at_lax}})
SELECT coalesce(s.month, x.month) AS month, least(s.admission_ward, x.admission_ward) AS admission_ward,
  coalesce(s.is_total, x.is_total) AS is_total,
  coalesce(s.administered, 0) AS administered_strict, coalesce(x.administered, 0) AS administered_lax,
  s.on_time_rate AS on_time_rate_strict, x.on_time_rate AS on_time_rate_lax
FROM s FULL JOIN x ON s.month = x.month AND s.k IS NOT DISTINCT FROM x.k AND s.is_total = x.is_total
