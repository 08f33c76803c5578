SELECT DISTINCT spell_id, patient_id, admitted_at, age, admission_ward, month
FROM {{include:cohort_ward_rows}}
