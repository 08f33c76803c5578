SELECT * FROM {{include:spell_first_dose}} WHERE first_dose_at IS NOT NULL
