SELECT min(drug) AS drug,
  count(*) AS order_rows,
  count(*) FILTER (WHERE display_line IS NULL) AS null_lines,
  count(dose_at) AS strict_read,
  count(dose_at_lax) AS lax_read
FROM (SELECT DISTINCT * FROM {{include:order_dose_times}}) o
WHERE lower(rtrim(drug)) LIKE '%daltep%'
   OR lower(rtrim(drug)) LIKE '%fondaparinux%'
   OR lower(rtrim(drug)) = 'heparin'
GROUP BY lower(rtrim(drug))
