-- Seven measures per month and folded admission ward, plus one organisation row per month.
WITH r AS (SELECT *, lower(rtrim(admission_ward)) AS ward_key FROM {{include:spell_first_dose}}),
g AS (
  SELECT month, ward_key, false AS is_total, min(admission_ward) AS admission_ward,
    count(*) AS total, count(first_dose_at) AS administered, count(*) FILTER (WHERE breach = 1) AS late
  FROM r GROUP BY month, ward_key
  UNION ALL
  SELECT month, NULL, true, NULL,
    count(*), count(first_dose_at), count(*) FILTER (WHERE breach = 1)
  FROM r GROUP BY month
)
SELECT month, admission_ward, is_total,
  CAST(total AS BIGINT) AS total, CAST(administered AS BIGINT) AS administered, CAST(late AS BIGINT) AS late,
  CAST(administered - late AS BIGINT) AS on_time, CAST(total - administered AS BIGINT) AS not_administered,
  CAST(administered - late AS DOUBLE) / NULLIF(administered, 0) AS on_time_rate,
  CAST(administered AS DOUBLE) / NULLIF(total, 0) AS administered_rate
FROM g
