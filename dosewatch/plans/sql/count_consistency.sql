SELECT month, min(admission_ward) AS admission_ward, count(*) AS report_rows,
  count(DISTINCT spell_id) AS spells, count(DISTINCT patient_id) AS patients
FROM {{include:spell_first_dose}}
GROUP BY month, lower(rtrim(admission_ward))
