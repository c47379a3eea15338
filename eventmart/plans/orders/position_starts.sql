SELECT DISTINCT position_id, log_id, item_id, dt AS dt_start
FROM order_details
WHERE is_marketplace = 1 AND status_id = 18 AND item_id > 0
  AND dt > TIMESTAMPTZ '1970-01-01 00:00:00+00'
