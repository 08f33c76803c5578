-- The summary for the calendar month before the month of the latest admission.
SELECT * FROM {{include:spell_compliance_summary}}
WHERE month = (SELECT date_trunc('month', max(admitted_at)) - INTERVAL 1 MONTH FROM spells)
