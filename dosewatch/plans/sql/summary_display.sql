SELECT month, admission_ward, is_total, strftime(month, '%b %y') AS month_label,
  CASE WHEN is_total THEN 'Trust' ELSE admission_ward END AS ward_label,
  CASE WHEN on_time_rate IS NULL THEN '-'
       ELSE printf('%.2f', round(CAST(on_time_rate AS DECIMAL(38, 18)) * 100, 2)) || '%' END AS on_time_pct,
  CASE WHEN administered_rate IS NULL THEN '-'
       ELSE printf('%.2f', round(CAST(administered_rate AS DECIMAL(38, 18)) * 100, 2)) || '%' END AS administered_pct
FROM {{include:spell_compliance_summary}}
