SELECT item_id, prodtype_id, dt
FROM operations
WHERE item_id > 0 AND dt IS NOT NULL AND prodtype_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY dt DESC, prodtype_id DESC) = 1
