WITH j AS (
  SELECT s.spell_id, s.patient_id, s.age,
    CAST(year(s.admitted_at) - year(p.born_at)
         - CASE WHEN month(s.admitted_at) < month(p.born_at)
                  OR (month(s.admitted_at) = month(p.born_at) AND day(s.admitted_at) < day(p.born_at))
                THEN 1 ELSE 0 END AS INTEGER) AS computed_age
  FROM (SELECT DISTINCT * FROM spells) s JOIN patients p ON p.patient_id = s.patient_id
  WHERE p.born_at IS NOT NULL
)
SELECT spell_id, patient_id, age, computed_age,
  (coalesce(age >= 16, false)) <> (computed_age >= 16) AS crosses_16
FROM j WHERE age IS NULL OR age <> computed_age
