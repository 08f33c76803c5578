WITH s AS (
  SELECT s.*, f.bleeding, f.risk_yes, w.spell_id IS NOT NULL AS ward_ok
  FROM (SELECT DISTINCT * FROM spells WHERE admitted_at BETWEEN {{start}} AND {{end}}) s
  LEFT JOIN {{include:form_flags}} f ON f.spell_id = s.spell_id
  LEFT JOIN (SELECT DISTINCT spell_id FROM {{include:passing_ward_rows}}) w ON w.spell_id = s.spell_id
),
t AS (
  SELECT date_trunc('month', admitted_at) AS month,
    CASE WHEN age IS NULL OR age < 16 THEN 1
         WHEN coalesce(bleeding, false) THEN 2
         WHEN NOT (coalesce(discharged_on > admitted_on, false) OR coalesce(risk_yes, false)) THEN 3
         WHEN NOT ward_ok THEN 4 ELSE 5 END AS stage
  FROM s
)
SELECT month, count(*) AS admitted,
  count(*) FILTER (WHERE stage = 1) AS dropped_age, count(*) FILTER (WHERE stage = 2) AS dropped_bleeding,
  count(*) FILTER (WHERE stage = 3) AS dropped_stay, count(*) FILTER (WHERE stage = 4) AS dropped_ward,
  count(*) FILTER (WHERE stage = 5) AS kept
FROM t GROUP BY month
