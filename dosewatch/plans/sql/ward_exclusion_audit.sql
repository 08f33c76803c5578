-- Each folded last-ward name a rule drops, with the first rule in list order that drops it.
WITH w AS (SELECT lower(rtrim(last_ward)) AS k, count(*) AS ward_rows FROM ward_stays GROUP BY 1)
SELECT k AS last_ward,
  CASE WHEN k IS NULL THEN 'missing'
       WHEN k = 'rs emergency department' THEN 'RS Emergency Department'
       WHEN k LIKE '%rs ed%' THEN '%RS ED%'
       WHEN k LIKE '%rs aec%' THEN '%RS AEC%'
       WHEN k LIKE '%rs aecu%' THEN '%RS AECU%'
       WHEN k LIKE '%rs cdu%' THEN '%RS CDU%'
       WHEN k LIKE '%rs mortuary%' THEN '%RS Mortuary%'
       WHEN k LIKE '%rs frailty%' THEN '%RS Frailty%'
       WHEN k LIKE '%rs delivery%' THEN '%RS Delivery%'
       WHEN k LIKE '%rs maternity%' THEN '%RS Maternity%'
       WHEN k LIKE '%rs cardiac%' THEN '%RS Cardiac%'
       WHEN k LIKE '%rs main theatre%' THEN '%RS Main Theatre%'
       WHEN k LIKE '%rs endo theatre%' THEN '%RS Endo Theatre%'
       WHEN k LIKE '%rs%theatre%' THEN '%RS%Theatre%'
       WHEN k LIKE '%rs chilworth%' THEN '%RS CHILWORTH%'
       WHEN k LIKE '%rs max%fac%' THEN '%RS MAX%FAC%'
       WHEN k LIKE '%rs hascombe pau%' THEN '%RS HASCOMBE PAU%'
       WHEN k LIKE '%rs midwife%' THEN '%RS MIDWIFE%'
       WHEN k LIKE '%re%aec%' THEN '%RE%AEC%'
       WHEN k LIKE '%sdec%' THEN '%SDEC%'
  END AS rule,
  ward_rows
FROM w
WHERE k IS NULL OR k NOT IN (SELECT lower(rtrim(last_ward)) FROM {{include:passing_ward_rows}})
