WITH s AS (SELECT DISTINCT spell_id, patient_id, date_trunc('month', admitted_at) AS month FROM spells),
touched AS (
  SELECT 'spells' AS source, spell_id FROM spells WHERE updated_at > {{since}}
  UNION SELECT 'form_answers', spell_id FROM form_answers WHERE updated_at > {{since}}
  UNION SELECT 'med_orders', spell_id FROM med_orders WHERE updated_at > {{since}}
  UNION SELECT 'ward_moves', spell_id FROM ward_moves WHERE updated_at > {{since}}
  UNION SELECT 'patient_changes', s.spell_id FROM s JOIN patient_changes p ON p.patient_id = s.patient_id WHERE p.updated_at > {{since}}
)
SELECT month, source, count(DISTINCT s.spell_id) AS changed_spells FROM s JOIN touched t ON t.spell_id = s.spell_id GROUP BY month, source
