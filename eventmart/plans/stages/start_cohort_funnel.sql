-- uses: position_starts
WITH milestones AS (
    SELECT DISTINCT * FROM (
        SELECT item_id, dt, 5 AS stage FROM operations WHERE prodtype_id IN (1004, 1204, 1007)
        UNION ALL
        SELECT item_id, dt, 6 FROM operations WHERE prodtype_id IN (16021, 30001)
        UNION ALL
        SELECT item_id, dt, 8 FROM item_locations JOIN storage_places USING (mx)
        WHERE isdeleted = 0 AND mx <> 0 AND mx_type_id IN (1106, 1107)
        UNION ALL
        SELECT item_id, dt, 9 FROM item_states WHERE state_id IN ('FTC', 'FIS')
    )
    WHERE dt <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
), starts AS (
    SELECT DISTINCT ON (position_id) *
    FROM position_starts
    WHERE dt_start <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
    ORDER BY dt_start, log_id
)
SELECT dt_start::DATE AS start_day, count(*) AS n_started, count(a.dt) AS n_stage5,
       count(b.dt) AS n_stage6, count(c.dt) AS n_stage8, count(d.dt) AS n_stage9,
       avg(date_diff('second', dt_start, d.dt)) AS avg_seconds
FROM starts s
ASOF LEFT JOIN (FROM milestones WHERE stage = 5) a ON a.item_id = s.item_id AND s.dt_start < a.dt
ASOF LEFT JOIN (FROM milestones WHERE stage = 6) b ON b.item_id = a.item_id AND a.dt < b.dt
ASOF LEFT JOIN (FROM milestones WHERE stage = 8) c ON c.item_id = b.item_id AND b.dt < c.dt
ASOF LEFT JOIN (FROM milestones WHERE stage = 9) d ON d.item_id = c.item_id AND c.dt < d.dt
GROUP BY 1
