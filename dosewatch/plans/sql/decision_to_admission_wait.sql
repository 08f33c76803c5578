SELECT r.month, min(r.admission_ward) AS admission_ward, count(s.decided_at) AS with_decision,
  avg(epoch_us(r.admitted_at) - epoch_us(s.decided_at)) / 3.6e9 AS mean_wait_hours,
  max(epoch_us(r.admitted_at) - epoch_us(s.decided_at)) / 3.6e9 AS max_wait_hours
FROM {{include:spell_first_dose}} r
JOIN (SELECT DISTINCT spell_id, decided_at FROM spells) s ON s.spell_id = r.spell_id
GROUP BY r.month, lower(rtrim(r.admission_ward))
