SELECT DISTINCT month, month + INTERVAL 1 MONTH - INTERVAL 1 SECOND AS month_end
FROM {{include:spell_compliance_summary}}
