WITH s AS (SELECT *, lower(rtrim(admission_ward)) AS k FROM {{include:spell_compliance_summary}} WHERE NOT is_total)
SELECT a.month, a.admission_ward,
  CAST(sum(b.on_time) AS BIGINT) AS window_on_time, CAST(sum(b.administered) AS BIGINT) AS window_administered,
  CAST(sum(b.on_time) AS DOUBLE) / NULLIF(sum(b.administered), 0) AS rolling_rate
FROM s a JOIN s b ON a.k IS NOT DISTINCT FROM b.k
  AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month
GROUP BY a.month, a.admission_ward, a.k
