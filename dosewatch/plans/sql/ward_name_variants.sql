WITH n AS (
  SELECT admission_ward AS name FROM ward_stays WHERE admission_ward IS NOT NULL
  UNION ALL SELECT last_ward FROM ward_stays WHERE last_ward IS NOT NULL
)
SELECT lower(rtrim(name)) AS ward, min(name) AS shown, count(DISTINCT name) AS spellings, count(*) AS uses
FROM n GROUP BY 1
