-- Per spell: a bleeding-risk yes on a VTE form, and a VTE risk yes on any form.
SELECT spell_id,
  bool_or(coalesce(lower(rtrim(form)) LIKE '%vte%' AND lower(rtrim(field)) = 'bleeding risk'
                   AND lower(rtrim(value)) = 'yes', false)) AS bleeding,
  bool_or(coalesce(lower(rtrim(field)) = 'vte risk' AND lower(rtrim(value)) = 'yes', false)) AS risk_yes
FROM form_answers
GROUP BY spell_id
