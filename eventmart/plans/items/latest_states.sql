SELECT item_id, state_id, dt
FROM item_states
WHERE item_id > 0 AND dt IS NOT NULL AND state_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY dt DESC, state_id DESC) = 1
