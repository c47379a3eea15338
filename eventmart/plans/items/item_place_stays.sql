WITH scans AS (
    SELECT item_id, dt, max(mx) AS mx
    FROM item_locations
    WHERE item_id > 0 AND isdeleted = 0 AND mx <> 0
      AND dt > TIMESTAMPTZ '1970-01-01 00:00:00+00'
      AND dt <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
    GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY dt)
            - row_number() OVER (PARTITION BY item_id, mx ORDER BY dt) AS island
    FROM scans
), stays AS (
    SELECT item_id, mx, min(dt) AS dt_from FROM islands GROUP BY item_id, mx, island
)
SELECT item_id, row_number() OVER w AS stay_no, mx, coalesce(mx_type_id, 0) AS mx_type_id, dt_from,
       lead(dt_from) OVER w AS dt_to,
       date_diff('second', dt_from, lead(dt_from) OVER w) AS stay_seconds
FROM stays LEFT JOIN storage_places USING (mx)
WINDOW w AS (PARTITION BY item_id ORDER BY dt_from)
