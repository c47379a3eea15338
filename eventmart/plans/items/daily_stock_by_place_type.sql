WITH lying AS (
    SELECT dt_snapshot, item_id, mx
    FROM generate_series(TIMESTAMPTZ '2023-12-21 00:00:00+00',
                         TIMESTAMPTZ '2024-01-31 00:00:00+00', INTERVAL 24 HOUR) t(dt_snapshot)
    JOIN item_locations ON dt <= dt_snapshot
    WHERE item_id > 0 AND isdeleted = 0 AND mx <> 0
      AND dt > TIMESTAMPTZ '1970-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY dt_snapshot, item_id ORDER BY dt DESC, mx DESC) = 1
)
SELECT dt_snapshot, coalesce(mx_type_id, 0) AS mx_type_id, sum(n)::BIGINT AS n_items,
       count(*) AS n_places, max(n) AS max_place_items
FROM (SELECT dt_snapshot, mx, count(*) AS n FROM lying GROUP BY ALL)
LEFT JOIN storage_places USING (mx)
GROUP BY 1, 2
