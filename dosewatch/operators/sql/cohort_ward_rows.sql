-- Cohort spells admitted in the period joined to their passing ward rows.
SELECT s.*, w.admission_ward, w.last_ward, date_trunc('month', s.admitted_at) AS month
FROM (SELECT DISTINCT * FROM spells) s
JOIN {{include:passing_ward_rows}} w ON w.spell_id = s.spell_id
LEFT JOIN {{include:form_flags}} f ON f.spell_id = s.spell_id
WHERE s.admitted_at BETWEEN {{start}} AND {{end}}
  AND s.age >= 16
  AND NOT coalesce(f.bleeding, false)
  AND (coalesce(s.discharged_on > s.admitted_on, false) OR coalesce(f.risk_yes, false))
