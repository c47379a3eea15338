-- uses: gate_events
WITH recent AS (
    FROM gate_events WHERE dt >= TIMESTAMPTZ '2024-01-17 00:00:00+00'
), moments AS (
    SELECT employee_id, dt, max(is_in) AS is_in,
           lag(dt) OVER w AS dt_prev, lag(max(is_in)) OVER w AS is_in_prev
    FROM recent
    GROUP BY employee_id, dt
    WINDOW w AS (PARTITION BY employee_id ORDER BY dt)
), starts AS (
    FROM moments
    WHERE is_in = 1
      AND (dt_prev IS NULL OR date_diff('hour', dt_prev, dt) > if(is_in_prev = 1, 22, 7))
), ends AS (
    SELECT employee_id, dt_prev AS dt FROM starts
    UNION
    SELECT employee_id, max(dt) FROM recent GROUP BY employee_id
), spans AS (
    SELECT s.employee_id, s.dt, min(e.dt) AS dt_smena_end
    FROM starts s LEFT JOIN ends e ON e.employee_id = s.employee_id AND e.dt > s.dt
    GROUP BY ALL
)
SELECT employee_id, office_id, dt AS dt_smena_start, dt_smena_end
FROM recent JOIN spans USING (employee_id, dt)
WHERE is_in = 1
