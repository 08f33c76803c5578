SELECT spell_id,
  CASE WHEN count(*) FILTER (WHERE answered_at IS NULL) = 0 THEN min(answered_at) END AS assessed_at,
  count(*) AS answers
FROM form_answers
WHERE lower(rtrim(form)) = 'vte risk assessment'
  AND lower(rtrim(section)) IN ('patient group', 'mobility')
  AND lower(rtrim(field)) = 'vte override'
  AND lower(rtrim(value)) = 'no override'
GROUP BY spell_id
