SELECT * FROM {{include:spell_compliance_summary}}
