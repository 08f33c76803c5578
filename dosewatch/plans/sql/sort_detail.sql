WITH r AS (SELECT * FROM {{include:spell_first_dose}}),
answers AS (
  SELECT DISTINCT spell_id, CASE WHEN lower(rtrim(value)) = 'yes' THEN answered_at END AS yes_at
  FROM form_answers WHERE lower(rtrim(form)) = 'vte risk assessment' AND lower(rtrim(section)) = 'prescribing'
),
shown AS (
  SELECT r.*, first_dose_at AS effective_dose_at FROM r WHERE first_dose_at IS NOT NULL
  UNION ALL
  SELECT r.*, a.yes_at FROM r LEFT JOIN answers a ON a.spell_id = r.spell_id WHERE first_dose_at IS NULL
)
SELECT row_number() OVER (ORDER BY s.spell_id, effective_dose_at NULLS FIRST, admission_ward NULLS FIRST) AS position,
  s.spell_id, effective_dose_at, admission_ward, s.patient_id, p.full_name, admitted_at, month, hours_to_dose, breach
FROM shown s LEFT JOIN patients p ON p.patient_id = s.patient_id
