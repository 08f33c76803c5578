SELECT CAST(hour(admitted_at) AS INTEGER) AS admission_hour, count(*) AS rows,
  count(first_dose_at) AS administered, count(*) FILTER (WHERE breach = 1) AS late,
  CAST(count(*) FILTER (WHERE breach = 1) AS DOUBLE) / NULLIF(count(first_dose_at), 0) AS late_rate
FROM {{include:spell_first_dose}}
GROUP BY 1
