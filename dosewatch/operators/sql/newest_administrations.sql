SELECT * FROM administrations QUALIFY row_number() OVER (PARTITION BY administration_id ORDER BY updated_at DESC) = 1
