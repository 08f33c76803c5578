-- Brute force: link every pair of one patient's stays that share an instant,
-- close the links transitively, and name each group by its smallest spell id.
WITH RECURSIVE s AS (
  SELECT DISTINCT spell_id, patient_id, admitted_at,
    CASE WHEN discharged_at IS NULL THEN TIMESTAMP '9999-12-31 23:59:59'
         ELSE greatest(admitted_at, discharged_at) END AS covers_to
  FROM spells WHERE patient_id IS NOT NULL
),
e AS (
  SELECT a.spell_id AS x, b.spell_id AS y
  FROM s a JOIN s b ON a.patient_id = b.patient_id AND a.spell_id <> b.spell_id
   AND a.admitted_at <= b.covers_to AND b.admitted_at <= a.covers_to
),
reach(x, y) AS (
  SELECT spell_id, spell_id FROM s
  UNION
  SELECT r.x, e.y FROM reach r JOIN e ON e.x = r.y
),
comp AS (SELECT x AS spell_id, min(y) AS root FROM reach GROUP BY x),
g AS (
  SELECT c.root, count(*) AS group_size, min(s.admitted_at) AS group_start
  FROM comp c JOIN s ON s.spell_id = c.spell_id GROUP BY c.root
)
SELECT s.patient_id, s.spell_id, g.group_start, g.group_size
FROM s JOIN comp c ON c.spell_id = s.spell_id JOIN g ON g.root = c.root
WHERE g.group_size >= 2
