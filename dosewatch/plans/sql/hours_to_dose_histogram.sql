SELECT month, min(admission_ward) AS admission_ward, band, count(*) AS spells
FROM (
  SELECT *, CASE WHEN hours_to_dose IS NULL THEN 'none'
                 WHEN hours_to_dose < 0 THEN 'before'
                 WHEN hours_to_dose <= 6 THEN '0-6'
                 WHEN hours_to_dose <= 14 THEN '7-14'
                 WHEN hours_to_dose <= 24 THEN '15-24'
                 WHEN hours_to_dose <= 48 THEN '25-48'
                 ELSE 'over 48' END AS band
  FROM {{include:spell_first_dose}}
)
GROUP BY month, lower(rtrim(admission_ward)), band
