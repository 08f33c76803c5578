WITH m AS (SELECT DISTINCT spell_id, lower(rtrim(admission_method)) AS method FROM spells),
r AS (
  SELECT r.admission_ward, r.breach, avg(CAST(r.breach AS DOUBLE)) OVER (PARTITION BY m.method, hour(r.admitted_at)) AS share
  FROM {{include:spell_first_dose}} r JOIN m ON m.spell_id = r.spell_id WHERE r.first_dose_at IS NOT NULL
)
SELECT min(admission_ward) AS admission_ward, count(*) AS doses, CAST(sum(breach) AS BIGINT) AS late, sum(share) AS expected,
  sum(breach) / nullif(sum(share), 0) AS ratio
FROM r GROUP BY lower(rtrim(admission_ward))
