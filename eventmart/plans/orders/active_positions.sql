SELECT * FROM (
    SELECT arg_max(item_id, log_id) FILTER (item_id IS NOT NULL) AS item_id,
           position_id,
           arg_max(status_id, log_id) FILTER (status_id IS NOT NULL) AS status_id,
           max(dt) AS dt,
           max(dt) FILTER (status_id = 18) AS dt_start,
           max(delivery_dt) AS delivery_dt
    FROM order_details
    WHERE is_marketplace = 1
    GROUP BY position_id
)
WHERE item_id > 0 AND status_id NOT IN (1, 8, 14)
  AND dt_start > TIMESTAMPTZ '1970-01-01 00:00:00+00'
