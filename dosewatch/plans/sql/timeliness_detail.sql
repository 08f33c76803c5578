-- Brute-force statement of the report rows: build every joined row except
-- notes, group, number each spell's groups by dose time, keep the first dose
-- or the undosed groups, then repeat each note by its group's row count.
WITH s AS (
  SELECT s.spell_id, s.patient_id, s.admitted_at, s.discharged_at, s.decided_at,
    p.full_name, p.born_at, date_trunc('month', s.admitted_at) AS month,
    coalesce(s.discharged_on > s.admitted_on, false) AS stay_ok
  FROM (SELECT DISTINCT * FROM spells) s
  LEFT JOIN {{include:form_flags}} f ON f.spell_id = s.spell_id
  LEFT JOIN patients p ON p.patient_id = s.patient_id
  WHERE s.admitted_at BETWEEN {{start}} AND {{end}} AND s.age >= 16 AND NOT coalesce(f.bleeding, false)
),
o AS (
  SELECT DISTINCT order_id, updated_at, spell_id, drug, display_line, ordered_at, {{dose_col}} AS dose_at
  FROM {{include:order_dose_times}}
  WHERE lower(rtrim(drug)) LIKE '%daltep%' OR lower(rtrim(drug)) LIKE '%fondaparinux%' OR lower(rtrim(drug)) = 'heparin'
),
a AS (
  SELECT spell_id, answered_at,
    row_number() OVER (PARTITION BY spell_id ORDER BY answered_at NULLS FIRST) AS rn
  FROM form_answers
  WHERE lower(rtrim(form)) = 'vte risk assessment' AND lower(rtrim(section)) IN ('patient group', 'mobility')
    AND lower(rtrim(field)) = 'vte override' AND lower(rtrim(value)) = 'no override'
),
r AS (
  SELECT DISTINCT spell_id, lower(rtrim(form)) AS f, lower(rtrim(section)) AS se, lower(rtrim(value)) AS v,
    CASE WHEN lower(rtrim(value)) = 'yes' THEN 'VTE Risk' WHEN lower(rtrim(value)) = 'no' THEN 'No VTE Risk' END AS risk_status
  FROM form_answers WHERE lower(rtrim(field)) = 'vte risk'
),
p AS (
  SELECT DISTINCT spell_id, lower(rtrim(form)) AS f, lower(rtrim(section)) AS se, lower(rtrim(field)) AS k,
    lower(rtrim(value)) AS v,
    CASE WHEN lower(rtrim(field)) = 'vte reason prophylaxis not prescribed' THEN 'VTE Prophylaxis Not Prescribed'
         WHEN lower(rtrim(field)) = 'vte prophylaxis prescribed' AND lower(rtrim(value)) = 'no' THEN 'VTE Prophylaxis Not Prescribed'
         WHEN lower(rtrim(field)) = 'vte prophylaxis prescribed' AND lower(rtrim(value)) = 'yes' THEN 'VTE Prophylaxis Prescribed'
    END AS prescription_status,
    CASE WHEN lower(rtrim(field)) = 'vte prophylaxis prescribed' AND lower(rtrim(value)) = 'yes' THEN answered_at END AS prescribed_at,
    CASE WHEN lower(rtrim(value)) = 'yes' THEN answered_at END AS yes_at
  FROM form_answers
  WHERE lower(rtrim(form)) = 'vte risk assessment' AND lower(rtrim(section)) = 'prescribing'
),
n AS (
  SELECT spell_id, list_sort(list(coalesce(field, '') || ': ' || coalesce(value, ''))) AS pairs
  FROM (
    SELECT DISTINCT spell_id, form, section, field, value FROM form_answers
    WHERE lower(rtrim(form)) LIKE '%anticoagulant dose check' OR lower(rtrim(form)) LIKE '%anticoagulant review%'
  ) GROUP BY spell_id
),
j AS (
  SELECT s.*, o.spell_id AS order_spell, o.drug, o.display_line, o.dose_at,
    CASE WHEN date_diff('hour', s.admitted_at, o.ordered_at) <= 14 THEN 1
         WHEN date_diff('hour', s.admitted_at, o.ordered_at) > 14 THEN 0 END AS order_on_time,
    a.spell_id IS NOT NULL AS assessed, a.answered_at AS assessed_at,
    r.risk_status, p.prescription_status, p.prescribed_at, p.yes_at,
    w.admission_ward, w.last_ward
  FROM s
  JOIN ward_stays w ON w.spell_id = s.spell_id
  LEFT JOIN o ON o.spell_id = s.spell_id
  LEFT JOIN a ON a.spell_id = s.spell_id
  LEFT JOIN r ON r.spell_id = s.spell_id
  LEFT JOIN p ON p.spell_id = s.spell_id
  WHERE (s.stay_ok OR r.risk_status = 'VTE Risk') AND (a.rn = 1 OR a.answered_at IS NULL)
),
g AS (
  SELECT spell_id, order_spell IS NULL AS no_order, assessed, assessed_at, risk_status, prescription_status,
    prescribed_at, coalesce(dose_at, yes_at) AS effective_dose_at, dose_at, order_on_time,
    lower(rtrim(drug)) AS drug_key, lower(rtrim(display_line)) AS line_key,
    lower(rtrim(admission_ward)) AS adm_key, lower(rtrim(last_ward)) AS last_key,
    min(drug) AS drug, min(display_line) AS display_line, min(admission_ward) AS admission_ward,
    min(last_ward) AS last_ward, count(*) AS c
  FROM j
  GROUP BY ALL
),
win AS (
  SELECT g.*,
    row_number() OVER (PARTITION BY spell_id ORDER BY dose_at NULLS FIRST, drug_key NULLS FIRST, line_key NULLS FIRST,
      risk_status NULLS FIRST, prescription_status NULLS FIRST, prescribed_at NULLS FIRST,
      effective_dose_at NULLS FIRST, order_on_time NULLS FIRST, adm_key NULLS FIRST, last_key NULLS FIRST) AS rn,
    count(*) OVER (PARTITION BY spell_id) AS groups
  FROM g
),
rows AS (
  SELECT w.spell_id, s.patient_id, s.full_name, s.admitted_at, s.discharged_at, s.decided_at,
    CASE WHEN w.assessed THEN 'VTE Risk Assessment Done' ELSE 'VTE Risk Assessment Not Done' END AS assessment_status,
    w.risk_status, w.assessed_at, w.prescription_status, w.prescribed_at,
    array_to_string(flatten(list_transform(coalesce(n.pairs, [': ']), lambda x: list_transform(range(w.c), lambda i: x))), ', ') AS notes,
    w.drug, w.display_line, w.drug_key, w.line_key,
    CAST(CASE WHEN w.dose_at IS NOT NULL THEN w.rn ELSE 0 END AS BIGINT) AS dose_seq,
    CAST(CASE WHEN w.dose_at IS NOT NULL THEN w.groups - w.rn + 1 ELSE 0 END AS BIGINT) AS dose_count,
    w.effective_dose_at,
    CAST(CASE WHEN w.rn = 1 THEN date_diff('hour', s.admitted_at, w.dose_at) END AS INTEGER) AS hours_to_dose,
    CASE WHEN w.rn = 1 AND date_diff('hour', s.admitted_at, w.dose_at) > 14 THEN 1 ELSE 0 END AS breach,
    s.born_at, w.admission_ward, w.last_ward, s.month
  FROM win w JOIN s ON s.spell_id = w.spell_id LEFT JOIN n ON n.spell_id = w.spell_id
),
kept AS (
  SELECT r.* FROM rows r
  WHERE r.dose_seq IN (0, 1)
    AND r.last_ward IN (SELECT last_ward FROM {{include:passing_ward_rows}})
)
SELECT spell_id, patient_id, full_name, admitted_at, discharged_at, decided_at, assessment_status, risk_status,
  assessed_at, prescription_status, prescribed_at, notes, min(drug) AS drug, min(display_line) AS display_line,
  dose_seq, dose_count, effective_dose_at, hours_to_dose, breach, born_at, admission_ward, last_ward, month,
  CASE WHEN notes = ': ' OR notes LIKE '%: , : %' THEN 'No Notes' ELSE notes END AS notes_clean
FROM kept
GROUP BY spell_id, patient_id, full_name, admitted_at, discharged_at, decided_at, assessment_status, risk_status,
  assessed_at, prescription_status, prescribed_at, notes, drug_key, line_key, dose_seq, dose_count,
  effective_dose_at, hours_to_dose, breach, born_at, admission_ward, last_ward, month
