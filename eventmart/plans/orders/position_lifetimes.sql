WITH changes AS (
    SELECT * FROM order_details
    WHERE is_marketplace = 1
      AND dt > TIMESTAMPTZ '1970-01-01 00:00:00+00'
      AND dt <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
), starts AS (
    SELECT position_id, dt AS dt_start, delivery_dt
    FROM changes
    WHERE status_id = 18
    QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY dt, log_id) = 1
)
SELECT s.position_id, s.dt_start, s.delivery_dt, min(c.dt) AS dt_closed
FROM starts s
LEFT JOIN changes c
    ON c.position_id = s.position_id AND c.dt > s.dt_start AND c.status_id IN (1, 8, 14)
GROUP BY ALL
