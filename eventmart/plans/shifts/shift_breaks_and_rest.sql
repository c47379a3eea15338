-- uses: distinct_shifts
WITH absences AS (
    SELECT employee_id, dt AS dt_out, lead(dt) OVER w AS dt_back
    FROM gate_events
    GROUP BY employee_id, dt
    WINDOW w AS (PARTITION BY employee_id ORDER BY dt)
    QUALIFY max(is_in) = 0 AND lead(max(is_in)) OVER w = 1
)
SELECT s.employee_id, s.dt_smena_start, s.dt_smena_end, count(a.dt_out) AS n_breaks,
       coalesce(sum(date_diff('second', a.dt_out, a.dt_back)), 0)::BIGINT AS break_seconds,
       date_diff('hour', s.dt_smena_end, (
           SELECT min(n.dt_smena_start) FROM distinct_shifts n
           WHERE n.employee_id = s.employee_id AND n.dt_smena_start > s.dt_smena_start
       )) AS rest_h
FROM distinct_shifts s
LEFT JOIN absences a
    ON a.employee_id = s.employee_id AND a.dt_out >= s.dt_smena_start
    AND a.dt_back <= s.dt_smena_end
WHERE s.dt_smena_end IS NOT NULL
GROUP BY s.employee_id, s.dt_smena_start, s.dt_smena_end
