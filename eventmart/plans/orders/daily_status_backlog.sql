SELECT dt_snapshot, status_id, count(*) AS n_positions
FROM (
    SELECT dt_snapshot, position_id, arg_max(status_id, log_id) AS status_id
    FROM generate_series(TIMESTAMPTZ '2023-12-21 00:00:00+00',
                         TIMESTAMPTZ '2024-01-31 00:00:00+00', INTERVAL 24 HOUR) t(dt_snapshot)
    JOIN order_details ON dt <= dt_snapshot
    WHERE is_marketplace = 1 AND status_id IS NOT NULL
      AND dt > TIMESTAMPTZ '1970-01-01 00:00:00+00'
    GROUP BY dt_snapshot, position_id
)
WHERE status_id NOT IN (1, 8, 14)
GROUP BY ALL
