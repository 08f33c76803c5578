SELECT lower(rtrim(form)) AS form, lower(rtrim(section)) AS section, lower(rtrim(field)) AS field,
  count(*) AS rows,
  count(DISTINCT spell_id) AS spells,
  count(*) FILTER (WHERE value IS NULL) AS null_values,
  count(DISTINCT lower(rtrim(value))) AS distinct_values,
  min(answered_at) AS first_at,
  max(answered_at) AS last_at
FROM form_answers
GROUP BY 1, 2, 3
