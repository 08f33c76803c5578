-- Runs of neighbouring moves within a ward, and the run entered last before the dose fell due.
WITH m AS (SELECT DISTINCT * FROM ward_moves WHERE entered_at IS NOT NULL),
marked AS (
  SELECT *, CAST(row_number() OVER w = 1 OR lower(rtrim(ward)) IS DISTINCT FROM lag(lower(rtrim(ward))) OVER w AS INTEGER) AS starts
  FROM m WINDOW w AS (PARTITION BY spell_id ORDER BY entered_at, move_id)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY spell_id ORDER BY entered_at, move_id) AS position FROM marked),
stays AS (
  SELECT spell_id, position, first(ward ORDER BY entered_at, move_id) AS ward, min(entered_at) AS entered_at,
    last(left_at ORDER BY entered_at, move_id) AS left_at
  FROM numbered GROUP BY spell_id, position
),
due AS (SELECT DISTINCT spell_id, date_trunc('hour', admitted_at) + INTERVAL 15 HOUR AS due_at FROM spells)
SELECT s.spell_id, CAST(s.position AS BIGINT) AS position, s.ward, s.entered_at, s.left_at,
  coalesce(s.position = max(s.position) FILTER (WHERE s.entered_at < d.due_at) OVER (PARTITION BY s.spell_id), false) AS due_here
FROM stays s LEFT JOIN due d ON d.spell_id = s.spell_id
