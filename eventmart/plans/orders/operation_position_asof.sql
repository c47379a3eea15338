-- uses: position_starts
SELECT o.item_id, o.employee_id, o.prodtype_id, o.dt, s.position_id, s.dt_start,
       date_diff('second', s.dt_start, o.dt) AS wait_seconds
FROM (SELECT * FROM operations WHERE dt IS NOT NULL) o
ASOF JOIN (
    SELECT item_id, dt_start, min(position_id) AS position_id FROM position_starts GROUP BY ALL
) s ON o.item_id = s.item_id AND o.dt > s.dt_start
