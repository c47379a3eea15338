SELECT * FROM order_details
QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY log_id DESC) = 1
