SELECT DISTINCT spell_id,
  CASE WHEN lower(rtrim(field)) = 'vte reason prophylaxis not prescribed' THEN 'VTE Prophylaxis Not Prescribed'
       WHEN lower(rtrim(field)) = 'vte prophylaxis prescribed' AND lower(rtrim(value)) = 'no' THEN 'VTE Prophylaxis Not Prescribed'
       WHEN lower(rtrim(field)) = 'vte prophylaxis prescribed' AND lower(rtrim(value)) = 'yes' THEN 'VTE Prophylaxis Prescribed'
  END AS prescription_status,
  CASE WHEN lower(rtrim(field)) = 'vte prophylaxis prescribed' AND lower(rtrim(value)) = 'yes' THEN answered_at END AS prescribed_at,
  CASE WHEN lower(rtrim(value)) = 'yes' THEN answered_at END AS yes_at
FROM form_answers
WHERE lower(rtrim(form)) = 'vte risk assessment' AND lower(rtrim(section)) = 'prescribing'
