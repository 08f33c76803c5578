WITH d AS (SELECT DISTINCT * FROM spells),
n AS (SELECT spell_id, max(updated_at) AS newest FROM d GROUP BY spell_id)
SELECT d.* FROM d JOIN n ON n.spell_id = d.spell_id AND d.updated_at = n.newest
