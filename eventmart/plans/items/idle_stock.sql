-- uses: item_latest_snapshot, active_positions
SELECT item_id, mx, mx_type_id, state_id,
       greatest(dt_place, dt_state, dt_operation) AS dt_last_seen,
       date_diff('hour', dt_last_seen, TIMESTAMPTZ '2024-01-31 00:00:00+00') AS idle_h
FROM item_latest_snapshot
WHERE mx <> 0
  AND dt_last_seen > TIMESTAMPTZ '1970-01-01 00:00:00+00'
  AND dt_last_seen < TIMESTAMPTZ '2024-01-17 00:00:00+00'
  AND (state_id IS NULL OR state_id NOT IN ('FTC', 'FIS'))
  AND item_id NOT IN (SELECT item_id FROM active_positions)
