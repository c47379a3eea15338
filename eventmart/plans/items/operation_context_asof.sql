WITH places AS (
    SELECT item_id, dt, max(mx) AS mx
    FROM item_locations
    WHERE item_id > 0 AND dt IS NOT NULL AND isdeleted = 0 AND mx <> 0
    GROUP BY ALL
), states AS (
    SELECT item_id, dt, max(state_id) AS state_id
    FROM item_states
    WHERE item_id > 0 AND dt IS NOT NULL AND state_id IS NOT NULL
    GROUP BY ALL
)
SELECT o.item_id, o.employee_id, o.prodtype_id, o.dt,
       p.mx, p.dt AS dt_place, s.state_id, s.dt AS dt_state
FROM operations o
ASOF LEFT JOIN places p ON p.item_id = o.item_id AND o.dt > p.dt
ASOF LEFT JOIN states s ON s.item_id = o.item_id AND o.dt > s.dt
