SELECT DISTINCT order_id, updated_at, coalesce(strength, '') || ' ' || coalesce(unit, '') AS dose_label
FROM med_orders
