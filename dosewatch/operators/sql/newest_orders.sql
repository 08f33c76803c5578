-- The newest version of every order that is for a clot-prevention drug.
SELECT * FROM (SELECT DISTINCT * FROM med_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
WHERE lower(rtrim(drug)) LIKE '%daltep%' OR lower(rtrim(drug)) LIKE '%fondaparinux%' OR lower(rtrim(drug)) = 'heparin'
