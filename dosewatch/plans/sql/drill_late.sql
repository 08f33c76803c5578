SELECT * FROM {{include:spell_first_dose}} WHERE breach = 1
