-- Every day of every stay is listed and marked as dosed or not; runs of undosed days share
-- the difference between their date and their number.
WITH g AS (
  SELECT DISTINCT o.spell_id, CAST(a.given_at AS DATE) AS day
  FROM {{include:newest_orders}} o JOIN {{include:newest_administrations}} a ON a.order_id = o.order_id
  WHERE lower(rtrim(a.outcome)) = 'given' AND a.given_at IS NOT NULL AND o.spell_id IS NOT NULL
),
s AS (
  SELECT spell_id, min(g.day) AS first_day,
    greatest(min(g.day) + 1, coalesce(CAST(any_value(s.discharged_at) AS DATE), (SELECT max(day) FROM g))) AS stop
  FROM g JOIN spells s USING (spell_id) GROUP BY spell_id
),
d AS (SELECT spell_id, first_day, CAST(unnest(generate_series(first_day, stop - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM s),
m AS (SELECT d.*, g.day IS NOT NULL AS dosed FROM d LEFT JOIN g ON g.spell_id = d.spell_id AND g.day = d.day),
r AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY spell_id, dosed ORDER BY day) AS INTEGER) AS run FROM m),
l AS (SELECT spell_id, max(n) AS n FROM (SELECT spell_id, count(*) AS n FROM r WHERE NOT dosed GROUP BY spell_id, run) GROUP BY spell_id)
SELECT m.spell_id, m.first_day, count(*) AS days, count(*) FILTER (WHERE dosed) AS dosed_days, coalesce(any_value(l.n), 0) AS longest_gap
FROM m LEFT JOIN l ON l.spell_id = m.spell_id
GROUP BY m.spell_id, m.first_day
