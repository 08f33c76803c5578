SELECT r.spell_id, r.admission_ward, r.month, a.spell_id IS NOT NULL AS assessed, a.assessed_at,
  CAST(date_diff('hour', r.admitted_at, a.assessed_at) AS INTEGER) AS hours_to_assessment
FROM {{include:spell_first_dose}} r
LEFT JOIN {{include:first_assessment}} a ON a.spell_id = r.spell_id
