SELECT r.*, p.full_name, p.born_at
FROM {{include:spell_first_dose}} r LEFT JOIN patients p ON p.patient_id = r.patient_id
