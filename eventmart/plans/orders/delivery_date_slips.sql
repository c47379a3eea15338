WITH promises AS (
    SELECT *, lag(delivery_dt) OVER (PARTITION BY position_id ORDER BY log_id) AS promised_before
    FROM order_details
    WHERE is_marketplace = 1 AND delivery_dt > DATE '1970-01-01'
)
SELECT position_id,
       arg_min(delivery_dt, log_id) AS first_delivery_dt,
       arg_max(delivery_dt, log_id) AS last_delivery_dt,
       count(*) FILTER (delivery_dt > promised_before) AS n_later,
       count(*) FILTER (delivery_dt < promised_before) AS n_earlier,
       (last_delivery_dt - first_delivery_dt)::INTEGER AS slip_days
FROM promises
GROUP BY position_id
HAVING count(DISTINCT delivery_dt) > 1
