-- uses: gate_events, past_operations
SELECT o.employee_id, o.dt::DATE AS work_day, count(*) AS qty_opers,
       count(*) FILTER (g.is_in = 0) AS n_outside, count(*) FILTER (g.is_in IS NULL) AS n_unseen
FROM (FROM past_operations WHERE employee_id IS NOT NULL) o
ASOF LEFT JOIN (SELECT employee_id, dt, max(is_in) AS is_in FROM gate_events GROUP BY ALL) g
    ON g.employee_id = o.employee_id AND o.dt > g.dt
GROUP BY 1, 2
HAVING n_outside + n_unseen > 0
