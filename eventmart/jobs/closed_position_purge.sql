SELECT * FROM order_details
WHERE position_id NOT IN (
    SELECT position_id FROM order_details
    WHERE status_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY log_id DESC) = 1
        AND status_id IN (1, 8, 14)
)
