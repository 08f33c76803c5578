SELECT answer_id, updated_at, spell_id, form, section, field, value, answered_at, count(*) AS copies
FROM form_answers GROUP BY ALL
