WITH s AS (
  SELECT s.spell_id, s.admitted_at, date_trunc('month', s.admitted_at) AS month, lower(rtrim(w.admission_ward)) AS k, min(w.admission_ward) AS ward
  FROM (SELECT DISTINCT spell_id, admitted_at FROM spells) s LEFT JOIN ward_stays w ON w.spell_id = s.spell_id
  GROUP BY ALL
),
f AS (SELECT lower(rtrim(form)) AS fk, min(form) AS form FROM form_answers WHERE form IS NOT NULL GROUP BY fk),
a AS (
  SELECT s.month, s.k, lower(rtrim(a.form)) AS fk, count(DISTINCT s.spell_id) AS charted,
    count(DISTINCT s.spell_id) FILTER (WHERE date_diff('hour', s.admitted_at, a.answered_at) <= 14) AS on_time
  FROM s JOIN form_answers a ON a.spell_id = s.spell_id GROUP BY ALL
),
c AS (SELECT month, k, min(ward) AS ward, count(*) AS spells FROM s GROUP BY month, k)
SELECT CAST(c.month AS TIMESTAMP) AS month, c.ward AS admission_ward, f.form, c.spells, coalesce(a.charted, 0) AS charted,
  coalesce(a.on_time, 0) AS on_time, coalesce(a.on_time, 0) / CAST(c.spells AS DOUBLE) AS on_time_rate
FROM c CROSS JOIN f LEFT JOIN a ON a.month = c.month AND a.k IS NOT DISTINCT FROM c.k AND a.fk = f.fk
