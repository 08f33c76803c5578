WITH o AS (SELECT * FROM {{include:newest_orders}} WHERE spell_id IS NOT NULL),
g AS (
  SELECT o.spell_id, min(a.given_at) AS given_at, count(*) AS doses
  FROM o JOIN {{include:newest_administrations}} a ON a.order_id = o.order_id
  WHERE lower(rtrim(a.outcome)) = 'given' AND a.given_at IS NOT NULL
  GROUP BY o.spell_id
),
f AS (SELECT spell_id, min(ordered_at) AS ordered_at FROM o GROUP BY spell_id)
SELECT f.spell_id, f.ordered_at, g.given_at, CAST(date_diff('hour', f.ordered_at, g.given_at) AS INTEGER) AS delay_hours,
  coalesce(g.doses, 0) AS doses
FROM f LEFT JOIN g ON g.spell_id = f.spell_id
