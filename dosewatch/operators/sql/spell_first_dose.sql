-- One row per cohort spell and admission ward with its first readable dose.
-- A spell is dosed only when all its prophylaxis order rows carry a dose time.
WITH c AS (SELECT DISTINCT spell_id, patient_id, admitted_at, month, admission_ward FROM {{include:cohort_ward_rows}}),
po AS (
  SELECT spell_id, count(*) AS n, count({{dose_col}}) AS n_read, min({{dose_col}}) AS earliest
  FROM {{include:order_dose_times}}
  WHERE spell_id IS NOT NULL
    AND (lower(rtrim(drug)) LIKE '%daltep%' OR lower(rtrim(drug)) LIKE '%fondaparinux%'
         OR lower(rtrim(drug)) = 'heparin')
  GROUP BY spell_id
),
d AS (
  SELECT c.*, CASE WHEN po.n > 0 AND po.n = po.n_read THEN po.earliest END AS first_dose_at
  FROM c LEFT JOIN po ON po.spell_id = c.spell_id
)
SELECT spell_id, patient_id, admitted_at, month, admission_ward, first_dose_at,
  CAST(date_diff('hour', admitted_at, first_dose_at) AS INTEGER) AS hours_to_dose,
  CASE WHEN date_diff('hour', admitted_at, first_dose_at) > 14 THEN 1 ELSE 0 END AS breach
FROM d
