SELECT * FROM {{include:spell_first_dose}}
