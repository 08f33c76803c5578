WITH p AS (SELECT DISTINCT spell_id, month, admission_ward, last_ward FROM {{include:cohort_ward_rows}}),
a AS (SELECT month, lower(rtrim(admission_ward)) AS k, min(admission_ward) AS name, count(DISTINCT spell_id) AS n
      FROM p GROUP BY 1, 2),
l AS (SELECT month, lower(rtrim(last_ward)) AS k, min(last_ward) AS name, count(DISTINCT spell_id) AS n
      FROM p GROUP BY 1, 2)
SELECT coalesce(a.month, l.month) AS month, least(a.name, l.name) AS ward,
  coalesce(a.n, 0) AS by_admission, coalesce(l.n, 0) AS by_last, coalesce(a.n, 0) - coalesce(l.n, 0) AS difference
FROM a FULL JOIN l ON a.month = l.month AND a.k IS NOT DISTINCT FROM l.k
