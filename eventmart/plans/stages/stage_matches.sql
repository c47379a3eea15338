-- uses: active_positions, latest_places, latest_states
SELECT a.position_id, a.item_id, a.dt_start, 9::BIGINT AS stage, s.dt AS dt_stage
FROM active_positions a JOIN latest_states s USING (item_id)
WHERE s.state_id IN ('FTC', 'FIS')
UNION ALL
SELECT a.position_id, a.item_id, a.dt_start, 8, p.dt
FROM active_positions a JOIN latest_places p USING (item_id) JOIN storage_places USING (mx)
WHERE mx_type_id IN (1106, 1107)
UNION ALL
SELECT a.position_id, a.item_id, a.dt_start, o.stage, o.dt
FROM active_positions a
JOIN (
    SELECT item_id, stage, max(dt) AS dt
    FROM operations
    JOIN (VALUES (16021, 6), (30001, 6), (1004, 5), (1204, 5), (1007, 5)) t(prodtype_id, stage)
        USING (prodtype_id)
    GROUP BY ALL
) o ON o.item_id = a.item_id AND o.dt > a.dt_start
UNION ALL
SELECT position_id, item_id, dt_start, stage, dt
FROM active_positions
JOIN (VALUES (27, 7), (36, 3), (23, 4), (18, 2), (4, 1)) t(status_id, stage) USING (status_id)
