SELECT spell_id, min(dose_at) AS first_dose_at, count(DISTINCT order_id) AS orders,
  count(DISTINCT order_id) FILTER (WHERE dose_at IS NULL) AS unreadable
FROM {{include:order_dose_times}}
WHERE spell_id IS NOT NULL
  AND (lower(rtrim(drug)) LIKE '%daltep%' OR lower(rtrim(drug)) LIKE '%fondaparinux%' OR lower(rtrim(drug)) = 'heparin')
GROUP BY spell_id
