WITH r AS (
  SELECT r.*, a.assessed_at,
    (SELECT min(ordered_at) FROM med_orders o WHERE o.spell_id = r.spell_id
     AND (lower(rtrim(drug)) LIKE '%daltep%' OR lower(rtrim(drug)) LIKE '%fondaparinux%' OR lower(rtrim(drug)) = 'heparin')) AS ordered_at
  FROM {{include:spell_first_dose}} r LEFT JOIN {{include:first_assessment}} a ON a.spell_id = r.spell_id
  WHERE r.breach = 1
),
e1 AS (
  SELECT *, CASE WHEN assessed_at IS NULL OR assessed_at < admitted_at THEN admitted_at
                 WHEN assessed_at > first_dose_at THEN first_dose_at ELSE assessed_at END AS e1 FROM r
),
e2 AS (
  SELECT *, CASE WHEN ordered_at IS NULL OR ordered_at < e1 THEN e1
                 WHEN ordered_at > first_dose_at THEN first_dose_at ELSE ordered_at END AS e2 FROM e1
),
h AS (
  SELECT month, admission_ward, epoch_us(e1) - epoch_us(admitted_at) AS a, epoch_us(e2) - epoch_us(e1) AS o,
    epoch_us(first_dose_at) - epoch_us(e2) AS d
  FROM e2
),
s AS (
  SELECT month, admission_ward, 'assessment' AS stage, a AS us, a >= o AND a >= d AS longest FROM h
  UNION ALL SELECT month, admission_ward, 'order', o, o > a AND o >= d FROM h
  UNION ALL SELECT month, admission_ward, 'dose', d, d > a AND d > o FROM h
)
SELECT month, min(admission_ward) AS admission_ward, stage, count(*) AS doses, CAST(sum(us) AS DOUBLE) / 3.6e9 AS hours,
  count(*) FILTER (WHERE longest) AS longest
FROM s GROUP BY month, lower(rtrim(admission_ward)), stage
