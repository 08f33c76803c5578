WITH r AS (SELECT spell_id, min(first_dose_at) AS first_dose_at FROM {{include:spell_first_dose}} GROUP BY spell_id),
s AS (SELECT DISTINCT spell_id, decided_at, admitted_at, discharged_at FROM spells),
p AS (SELECT spell_id, min(prescribed_at) AS prescribed_at FROM {{include:prescription_status}} GROUP BY spell_id),
e AS (
  SELECT r.spell_id, 'decided' AS event, s.decided_at AS "at" FROM r JOIN s USING (spell_id)
  UNION ALL SELECT r.spell_id, 'admitted', s.admitted_at FROM r JOIN s USING (spell_id)
  UNION ALL SELECT r.spell_id, 'assessed', a.assessed_at FROM r JOIN {{include:first_assessment}} a USING (spell_id)
  UNION ALL SELECT r.spell_id, 'prescribed', p.prescribed_at FROM r JOIN p USING (spell_id)
  UNION ALL SELECT r.spell_id, 'first_dose', r.first_dose_at FROM r
  UNION ALL SELECT r.spell_id, 'discharged', s.discharged_at FROM r JOIN s USING (spell_id)
)
SELECT spell_id, event, "at" FROM e WHERE "at" IS NOT NULL
