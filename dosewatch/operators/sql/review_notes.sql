SELECT spell_id, notes,
  CASE WHEN notes = ': ' OR notes LIKE '%: , : %' THEN 'No Notes' ELSE notes END AS notes_clean
FROM (
  SELECT spell_id,
    string_agg(coalesce(field, '') || ': ' || coalesce(value, ''), ', '
               ORDER BY coalesce(field, '') || ': ' || coalesce(value, '')) AS notes
  FROM (
    SELECT DISTINCT spell_id, form, section, field, value FROM form_answers
    WHERE lower(rtrim(form)) LIKE '%anticoagulant dose check' OR lower(rtrim(form)) LIKE '%anticoagulant review%'
  )
  GROUP BY spell_id
)
