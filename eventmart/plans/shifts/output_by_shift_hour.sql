-- uses: distinct_shifts
WITH shift_hours AS (
    SELECT *, unnest(generate_series(0, date_diff('hour', dt_smena_start, dt_smena_end)))
                  AS shift_hour
    FROM distinct_shifts
    WHERE dt_smena_end IS NOT NULL
)
SELECT shift_hour, count(DISTINCT (s.employee_id, dt_smena_start)) AS n_shifts,
       count(o.dt) AS qty_opers, qty_opers / n_shifts AS opers_per_shift
FROM shift_hours s
LEFT JOIN operations o
    ON o.employee_id = s.employee_id AND o.dt BETWEEN dt_smena_start AND dt_smena_end
    AND date_trunc('hour', o.dt) = date_trunc('hour', dt_smena_start) + to_hours(shift_hour)
GROUP BY shift_hour
