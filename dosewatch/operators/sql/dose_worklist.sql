WITH p AS (SELECT max(admitted_at) AS now FROM spells),
f AS (SELECT a.* FROM form_answers a, p WHERE a.answered_at IS NULL OR a.answered_at <= p.now),
o AS {{include:newest_orders}},
g AS (
  SELECT o.spell_id FROM o JOIN {{include:newest_administrations}} a ON a.order_id = o.order_id, p
  WHERE lower(rtrim(a.outcome)) = 'given' AND a.given_at <= p.now
),
s AS (
  SELECT DISTINCT spell_id, patient_id, admitted_at, date_trunc('hour', admitted_at) + INTERVAL 15 HOUR AS late_from
  FROM spells, p
  WHERE admitted_at <= p.now AND (discharged_at IS NULL OR discharged_at > p.now) AND age >= 16
)
SELECT s.spell_id, s.patient_id,
  (SELECT m.ward FROM ward_moves m WHERE m.spell_id = s.spell_id AND m.entered_at <= p.now
   ORDER BY m.entered_at DESC, m.move_id DESC LIMIT 1) AS ward,
  s.admitted_at, s.late_from, s.late_from <= p.now AS overdue,
  s.spell_id IN (SELECT spell_id FROM f WHERE lower(rtrim(field)) = 'vte risk' AND lower(rtrim(value)) = 'yes') AS at_risk,
  EXISTS (SELECT 1 FROM o WHERE o.spell_id = s.spell_id AND (o.ordered_at IS NULL OR o.ordered_at <= p.now)) AS ordered
FROM s, p
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.spell_id = s.spell_id)
  AND NOT EXISTS (SELECT 1 FROM f WHERE f.spell_id = s.spell_id AND lower(form) LIKE '%vte%'
                  AND lower(rtrim(field)) = 'bleeding risk' AND lower(rtrim(value)) = 'yes')
