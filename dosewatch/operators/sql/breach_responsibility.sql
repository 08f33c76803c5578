SELECT r.month, min(r.admission_ward) AS admission_ward, min(t.ward) AS due_ward, count(*) AS total,
  count(*) FILTER (WHERE r.breach = 1) AS late, count(*) FILTER (WHERE r.first_dose_at IS NULL) AS undosed
FROM {{include:spell_first_dose}} r
LEFT JOIN (SELECT * FROM {{include:ward_transfer_timeline}} WHERE due_here) t ON t.spell_id = r.spell_id
GROUP BY r.month, lower(rtrim(r.admission_ward)), lower(rtrim(t.ward))
