-- Per table, distinct rows with their copy count and first failing reason;
-- of copies of a usable row one stays clean.
WITH sp AS (SELECT DISTINCT spell_id FROM spells),
pa AS (SELECT DISTINCT patient_id FROM patients),
fa AS (SELECT *, count(*) AS copies FROM form_answers GROUP BY ALL),
mo AS (SELECT *, count(*) AS copies FROM med_orders GROUP BY ALL),
ws AS (SELECT *, count(*) AS copies FROM ward_stays GROUP BY ALL),
s AS (SELECT *, count(*) AS copies FROM spells GROUP BY ALL),
p AS (SELECT *, count(*) AS copies FROM patients GROUP BY ALL),
r AS (
  SELECT 'form_answers' AS source_table, copies,
    CASE WHEN spell_id IS NULL THEN 'missing_spell'
         WHEN spell_id NOT IN (SELECT spell_id FROM sp) THEN 'unknown_spell' END AS reason FROM fa
  UNION ALL
  SELECT 'med_orders', copies,
    CASE WHEN spell_id IS NULL THEN 'missing_spell'
         WHEN spell_id NOT IN (SELECT spell_id FROM sp) THEN 'unknown_spell' END FROM mo
  UNION ALL
  SELECT 'ward_stays', copies,
    CASE WHEN spell_id IS NULL THEN 'missing_spell'
         WHEN spell_id NOT IN (SELECT spell_id FROM sp) THEN 'unknown_spell' END FROM ws
  UNION ALL
  SELECT 'spells', copies,
    CASE WHEN patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM pa) THEN 'unknown_patient' END FROM s
  UNION ALL
  SELECT 'patients', copies, NULL FROM p
)
SELECT source_table, coalesce(reason, 'repeat') AS reason,
  CAST(sum(CASE WHEN reason IS NULL THEN copies - 1 ELSE copies END) AS BIGINT) AS rows
FROM r GROUP BY 1, 2
HAVING sum(CASE WHEN reason IS NULL THEN copies - 1 ELSE copies END) > 0
