-- uses: distinct_shifts
SELECT * FROM (
    SELECT s.employee_id, s.dt_smena_start, e.dt AS dt_last_entry,
           date_diff('hour', s.dt_smena_start, (
               SELECT max(dt) FROM turnstile WHERE dt <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
           )) AS diff_h
    FROM distinct_shifts s
    JOIN (SELECT DISTINCT ON (employee_id) * FROM gate_events ORDER BY dt DESC, is_in DESC) e
        ON e.employee_id = s.employee_id AND e.dt = s.dt_smena_end AND e.is_in = 1
)
WHERE diff_h BETWEEN 15 AND 22
