SELECT DISTINCT order_id, updated_at, spell_id, drug, dose_at
FROM {{include:order_dose_times}}
WHERE lower(rtrim(drug)) LIKE '%daltep%'
   OR lower(rtrim(drug)) LIKE '%fondaparinux%'
   OR lower(rtrim(drug)) LIKE '%apixaban%'
   OR lower(rtrim(drug)) LIKE '%warfarin%'
   OR lower(rtrim(drug)) LIKE '%rivaroxaban%'
   OR lower(rtrim(drug)) LIKE '%edoxaban%'
   OR lower(rtrim(drug)) LIKE '%dabigatran%'
   OR lower(rtrim(drug)) = 'heparin'
