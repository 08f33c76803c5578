-- Ward rows whose last ward is known and matches none of the exclusion rules.
SELECT spell_id, admission_ward, last_ward
FROM ward_stays
WHERE last_ward IS NOT NULL
  AND lower(rtrim(last_ward)) <> 'rs emergency department'
  AND lower(rtrim(last_ward)) NOT LIKE '%rs ed%'
  AND lower(rtrim(last_ward)) NOT LIKE '%rs aec%'
  AND lower(rtrim(last_ward)) NOT LIKE '%rs aecu%'
  AND lower(rtrim(last_ward)) NOT LIKE '%rs cdu%'
  AND lower(rtrim(last_ward)) NOT LIKE '%rs mortuary%'
  AND lower(rtrim(last_ward)) NOT LIKE '%rs frailty%'
  AND lower(rtrim(last_ward)) NOT LIKE '%rs delivery%'
  AND lower(rtrim(last_ward)) NOT LIKE '%rs maternity%'
  AND lower(rtrim(last_ward)) NOT LIKE '%rs cardiac%'
  AND lower(rtrim(last_ward)) NOT LIKE '%rs main theatre%'
  AND lower(rtrim(last_ward)) NOT LIKE '%rs endo theatre%'
  AND lower(rtrim(last_ward)) NOT LIKE '%rs%theatre%'
  AND lower(rtrim(last_ward)) NOT LIKE '%rs chilworth%'
  AND lower(rtrim(last_ward)) NOT LIKE '%rs max%fac%'
  AND lower(rtrim(last_ward)) NOT LIKE '%rs hascombe pau%'
  AND lower(rtrim(last_ward)) NOT LIKE '%rs midwife%'
  AND lower(rtrim(last_ward)) NOT LIKE '%re%aec%'
  AND lower(rtrim(last_ward)) NOT LIKE '%sdec%'
