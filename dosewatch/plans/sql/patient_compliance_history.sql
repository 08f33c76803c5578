SELECT patient_id, count(DISTINCT spell_id) AS spells,
  count(DISTINCT spell_id) FILTER (WHERE first_dose_at IS NOT NULL) AS dosed,
  count(DISTINCT spell_id) FILTER (WHERE breach = 1) AS late,
  max(admitted_at) AS last_admitted_at
FROM {{include:spell_first_dose}}
GROUP BY patient_id
