-- uses: active_positions
SELECT p.position_id, p.item_id, p.dt_start, o.dt AS dt_operation, o.prodtype_id, o.employee_id,
       date_diff('second', p.dt_start, o.dt) AS wait_seconds
FROM active_positions p
LEFT JOIN operations o ON o.item_id = p.item_id AND o.dt > p.dt_start
QUALIFY row_number() OVER (
    PARTITION BY p.position_id ORDER BY o.dt, o.prodtype_id NULLS LAST, o.employee_id NULLS LAST
) = 1
