SELECT DISTINCT spell_id,
  CASE WHEN lower(rtrim(value)) = 'yes' THEN 'VTE Risk'
       WHEN lower(rtrim(value)) = 'no' THEN 'No VTE Risk' END AS risk_status
FROM form_answers
WHERE lower(rtrim(field)) = 'vte risk'
