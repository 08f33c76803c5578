-- Every stored order row with its dose time under the strict and lax reading.
-- m is the first dd/Mon/yy HH:mm:ss match plus up to two following characters.
SELECT o.* EXCLUDE (m, mon, dd, yr, ok),
  CASE WHEN ok AND regexp_full_match(substr(m, 19, 2), ' *')
       THEN TRY_CAST(printf('%04d-%02d-%02d %s', yr, mon, dd, substr(m, 11, 8)) AS TIMESTAMP) END AS dose_at,
  CASE WHEN ok
       THEN TRY_CAST(printf('%04d-%02d-%02d %s', yr, mon, dd, substr(m, 11, 8)) AS TIMESTAMP) END AS dose_at_lax
FROM (
  SELECT *,
    length(m) >= 18
      AND mon > 0
      AND TRY_CAST(substr(m, 11, 2) AS INTEGER) < 24
      AND TRY_CAST(substr(m, 14, 2) AS INTEGER) < 60
      AND TRY_CAST(substr(m, 17, 2) AS INTEGER) < 60 AS ok
  FROM (
    SELECT *,
      coalesce(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                             lower(substr(m, 4, 3))), 0) AS mon,
      TRY_CAST(substr(m, 1, 2) AS INTEGER) AS dd,
      CASE WHEN TRY_CAST(substr(m, 8, 2) AS INTEGER) < 50 THEN 2000 ELSE 1900 END
        + TRY_CAST(substr(m, 8, 2) AS INTEGER) AS yr
    FROM (
      SELECT *, regexp_extract(display_line, '(?s)\d\d/[A-Za-z]{3}/\d\d \d\d:\d\d:\d\d.{0,2}', 0) AS m
      FROM med_orders
    )
  )
) o
