WITH d AS (SELECT DISTINCT * FROM form_answers),
n AS (SELECT answer_id, count(DISTINCT updated_at) AS versions, max(updated_at) AS newest FROM d GROUP BY answer_id)
SELECT d.*, n.versions FROM d JOIN n ON n.answer_id = d.answer_id AND d.updated_at = n.newest
