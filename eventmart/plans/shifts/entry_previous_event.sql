-- uses: gate_events
SELECT e.employee_id, e.office_id, e.dt, p.dt AS dt_prev, p.is_in AS is_in_prev,
       date_diff('hour', p.dt, e.dt) AS diff_h,
       p.dt IS NULL OR diff_h > if(p.is_in = 1, 22, 7) AS starts_shift
FROM (FROM gate_events WHERE is_in = 1) e
ASOF LEFT JOIN (SELECT employee_id, dt, max(is_in) AS is_in FROM gate_events GROUP BY ALL) p
    ON p.employee_id = e.employee_id AND e.dt > p.dt
