SELECT item_id, row_number() OVER w AS seq, dt, event_kind, code,
       date_diff('second', lag(dt) OVER w, dt) AS gap_seconds
FROM (
    SELECT item_id, dt, 'order' AS event_kind, status_id::VARCHAR AS code FROM order_details
    UNION ALL SELECT item_id, dt, 'location', mx::VARCHAR FROM item_locations WHERE isdeleted = 0
    UNION ALL SELECT item_id, dt, 'state', state_id FROM item_states
    UNION ALL SELECT item_id, dt, 'operation', prodtype_id::VARCHAR FROM operations
)
WHERE item_id > 0
  AND dt > TIMESTAMPTZ '1970-01-01 00:00:00+00'
  AND dt <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
WINDOW w AS (PARTITION BY item_id ORDER BY dt, event_kind, code NULLS FIRST)
