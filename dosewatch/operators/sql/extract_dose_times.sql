SELECT DISTINCT order_id, updated_at, spell_id, drug, dose_at, dose_at_lax
FROM {{include:order_dose_times}}
