SELECT month, admission_ward, on_time_rate, administered,
  CAST(rank() OVER (PARTITION BY month ORDER BY on_time_rate DESC) AS INTEGER) AS ranking
FROM {{include:spell_compliance_summary}}
WHERE NOT is_total AND on_time_rate IS NOT NULL
QUALIFY rank() OVER (PARTITION BY month ORDER BY on_time_rate DESC) <= 5
