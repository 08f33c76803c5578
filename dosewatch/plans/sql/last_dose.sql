WITH t AS (
  SELECT spell_id, max(dose_at) AS latest, count(DISTINCT dose_at) AS n
  FROM {{include:order_dose_times}}
  WHERE dose_at IS NOT NULL
    AND (lower(rtrim(drug)) LIKE '%daltep%' OR lower(rtrim(drug)) LIKE '%fondaparinux%' OR lower(rtrim(drug)) = 'heparin')
  GROUP BY spell_id
)
SELECT r.spell_id, r.admission_ward, r.first_dose_at,
  CASE WHEN r.first_dose_at IS NOT NULL THEN t.latest END AS last_dose_at,
  CAST(CASE WHEN r.first_dose_at IS NOT NULL THEN t.n ELSE 0 END AS BIGINT) AS dose_times
FROM {{include:spell_first_dose}} r LEFT JOIN t ON t.spell_id = r.spell_id
