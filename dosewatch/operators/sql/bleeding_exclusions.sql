SELECT spell_id, min(answered_at) AS first_flagged_at, count(*) AS answers
FROM form_answers
WHERE lower(rtrim(form)) LIKE '%vte%' AND lower(rtrim(field)) = 'bleeding risk' AND lower(rtrim(value)) = 'yes'
GROUP BY spell_id
