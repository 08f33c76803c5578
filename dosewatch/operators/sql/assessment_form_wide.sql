SELECT spell_id,
  arg_max_null(value, (coalesce(answered_at, TIMESTAMP '0001-01-01'), updated_at, answer_id)) FILTER (WHERE lower(rtrim(field)) = 'vte override') AS override,
  arg_max_null(value, (coalesce(answered_at, TIMESTAMP '0001-01-01'), updated_at, answer_id)) FILTER (WHERE lower(rtrim(field)) = 'vte risk') AS vte_risk,
  arg_max_null(value, (coalesce(answered_at, TIMESTAMP '0001-01-01'), updated_at, answer_id)) FILTER (WHERE lower(rtrim(field)) = 'bleeding risk') AS bleeding_risk,
  arg_max_null(value, (coalesce(answered_at, TIMESTAMP '0001-01-01'), updated_at, answer_id)) FILTER (WHERE lower(rtrim(field)) = 'vte prophylaxis prescribed') AS prescribed,
  arg_max_null(value, (coalesce(answered_at, TIMESTAMP '0001-01-01'), updated_at, answer_id)) FILTER (WHERE lower(rtrim(field)) = 'vte reason prophylaxis not prescribed') AS not_prescribed_reason,
  arg_max_null(value, (coalesce(answered_at, TIMESTAMP '0001-01-01'), updated_at, answer_id)) FILTER (WHERE lower(rtrim(field)) = 'stockings') AS stockings,
  count(*) AS answers
FROM form_answers
WHERE lower(rtrim(form)) = 'vte risk assessment'
GROUP BY spell_id
