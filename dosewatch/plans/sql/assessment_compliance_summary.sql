WITH a AS (
  SELECT DISTINCT spell_id FROM form_answers
  WHERE lower(rtrim(form)) = 'vte risk assessment' AND lower(rtrim(section)) IN ('patient group', 'mobility')
    AND lower(rtrim(field)) = 'vte override' AND lower(rtrim(value)) = 'no override'
),
k AS (SELECT DISTINCT spell_id FROM form_answers WHERE lower(rtrim(field)) = 'vte risk' AND lower(rtrim(value)) = 'yes')
SELECT r.month, min(r.admission_ward) AS admission_ward, count(DISTINCT r.spell_id) AS spells,
  count(DISTINCT a.spell_id) AS assessed, count(DISTINCT k.spell_id) AS at_risk,
  CAST(count(DISTINCT a.spell_id) AS DOUBLE) / NULLIF(count(DISTINCT r.spell_id), 0) AS assessed_rate
FROM {{include:spell_first_dose}} r
LEFT JOIN a ON a.spell_id = r.spell_id
LEFT JOIN k ON k.spell_id = r.spell_id
GROUP BY r.month, lower(rtrim(r.admission_ward))
