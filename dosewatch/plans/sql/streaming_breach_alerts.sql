WITH d AS (
  SELECT spell_id, min(dose_at) AS first_dose_at FROM {{include:order_dose_times}}
  WHERE spell_id IS NOT NULL
    AND (lower(rtrim(drug)) LIKE '%daltep%' OR lower(rtrim(drug)) LIKE '%fondaparinux%' OR lower(rtrim(drug)) = 'heparin')
  GROUP BY spell_id
)
SELECT s.spell_id, s.admitted_at, date_trunc('hour', s.admitted_at) + INTERVAL 15 HOUR AS alert_at, d.first_dose_at
FROM (SELECT DISTINCT spell_id, admitted_at, age FROM spells) s LEFT JOIN d ON d.spell_id = s.spell_id
WHERE s.age >= 16 AND (d.first_dose_at IS NULL OR date_diff('hour', s.admitted_at, d.first_dose_at) > 14)
