WITH k AS (SELECT DISTINCT spell_id FROM form_answers WHERE lower(rtrim(field)) = 'vte risk' AND lower(rtrim(value)) = 'yes'),
p AS (
  SELECT DISTINCT spell_id FROM form_answers
  WHERE lower(rtrim(form)) = 'vte risk assessment' AND lower(rtrim(section)) = 'prescribing'
    AND lower(rtrim(field)) = 'vte prophylaxis prescribed' AND lower(rtrim(value)) = 'yes'
    AND lower(rtrim(field)) <> 'vte reason prophylaxis not prescribed'
),
o AS (
  SELECT DISTINCT spell_id FROM med_orders
  WHERE lower(rtrim(drug)) LIKE '%daltep%' OR lower(rtrim(drug)) LIKE '%fondaparinux%' OR lower(rtrim(drug)) = 'heparin'
)
SELECT r.spell_id, r.admission_ward, r.month, p.spell_id IS NOT NULL AS prescribed, o.spell_id IS NOT NULL AS any_order
FROM {{include:spell_first_dose}} r
JOIN k ON k.spell_id = r.spell_id
LEFT JOIN p ON p.spell_id = r.spell_id
LEFT JOIN o ON o.spell_id = r.spell_id
WHERE r.first_dose_at IS NULL
