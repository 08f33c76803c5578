WITH r AS (SELECT *, lower(rtrim(admission_ward)) AS ward_key FROM {{include:timeliness_detail}}),
g AS (
  SELECT month, ward_key, false AS is_total, min(admission_ward) AS admission_ward, count(spell_id) AS total,
    sum(breach) AS late, sum(CASE WHEN breach = 0 THEN dose_seq ELSE 0 END) AS on_time, sum(dose_seq) AS administered,
    count(*) FILTER (WHERE effective_dose_at IS NULL) AS not_administered
  FROM r GROUP BY month, ward_key
  UNION ALL
  SELECT month, NULL, true, NULL, count(spell_id), sum(breach), sum(CASE WHEN breach = 0 THEN dose_seq ELSE 0 END),
    sum(dose_seq), count(*) FILTER (WHERE effective_dose_at IS NULL)
  FROM r GROUP BY month
)
SELECT month, admission_ward, is_total, CAST(total AS BIGINT) AS total,
  CAST(on_time AS DOUBLE) / NULLIF(administered, 0) AS on_time_rate, CAST(late AS BIGINT) AS late,
  CAST(on_time AS BIGINT) AS on_time, CAST(administered AS DOUBLE) / NULLIF(total, 0) AS administered_rate,
  CAST(not_administered AS BIGINT) AS not_administered, CAST(administered AS BIGINT) AS administered
FROM g
