-- The earlier report: period and month from the discharge date, rows grouped by last ward.
WITH c AS (
  SELECT DISTINCT s.spell_id, s.admitted_at, w.last_ward AS ward,
    CAST(date_trunc('month', s.discharged_on) AS TIMESTAMP) AS month
  FROM (SELECT DISTINCT * FROM spells) s
  JOIN {{include:passing_ward_rows}} w ON w.spell_id = s.spell_id
  LEFT JOIN {{include:form_flags}} f ON f.spell_id = s.spell_id
  WHERE s.discharged_on BETWEEN CAST({{start}} AS DATE) AND CAST({{end}} AS DATE)
    AND s.age >= 16 AND NOT coalesce(f.bleeding, false)
    AND (coalesce(s.discharged_on > s.admitted_on, false) OR coalesce(f.risk_yes, false))
),
po AS (
  SELECT spell_id, count(*) AS n, count(dose_at) AS n_read, min(dose_at) AS earliest
  FROM {{include:order_dose_times}}
  WHERE spell_id IS NOT NULL
    AND (lower(rtrim(drug)) LIKE '%daltep%' OR lower(rtrim(drug)) LIKE '%fondaparinux%' OR lower(rtrim(drug)) = 'heparin')
  GROUP BY spell_id
),
r AS (
  SELECT c.*, lower(rtrim(c.ward)) AS ward_key,
    CASE WHEN po.n > 0 AND po.n = po.n_read THEN po.earliest END AS first_dose_at
  FROM c LEFT JOIN po ON po.spell_id = c.spell_id
),
b AS (SELECT *, CASE WHEN date_diff('hour', admitted_at, first_dose_at) > 14 THEN 1 ELSE 0 END AS breach FROM r),
g AS (
  SELECT month, ward_key, false AS is_total, min(ward) AS admission_ward,
    count(*) AS total, count(first_dose_at) AS administered, count(*) FILTER (WHERE breach = 1) AS late
  FROM b GROUP BY month, ward_key
  UNION ALL
  SELECT month, NULL, true, NULL, count(*), count(first_dose_at), count(*) FILTER (WHERE breach = 1)
  FROM b GROUP BY month
)
SELECT month, admission_ward, is_total,
  CAST(total AS BIGINT) AS total, CAST(administered AS BIGINT) AS administered, CAST(late AS BIGINT) AS late,
  CAST(administered - late AS BIGINT) AS on_time, CAST(total - administered AS BIGINT) AS not_administered,
  CAST(administered - late AS DOUBLE) / NULLIF(administered, 0) AS on_time_rate,
  CAST(administered AS DOUBLE) / NULLIF(total, 0) AS administered_rate
FROM g
