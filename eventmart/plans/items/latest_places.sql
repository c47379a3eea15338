SELECT item_id, mx, dt
FROM item_locations
WHERE item_id > 0 AND dt IS NOT NULL AND isdeleted = 0 AND mx <> 0
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY dt DESC, mx DESC) = 1
