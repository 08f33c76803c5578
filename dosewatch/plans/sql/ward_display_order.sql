WITH g AS (
  SELECT lower(rtrim(admission_ward)) AS k, min(admission_ward) AS admission_ward, min(lower(rtrim(last_ward))) AS sort_key
  FROM {{include:cohort_ward_rows}} GROUP BY 1
)
SELECT admission_ward, sort_key, row_number() OVER (ORDER BY sort_key NULLS FIRST, k NULLS FIRST) AS position FROM g
