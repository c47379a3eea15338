-- uses: distinct_shifts
WITH spans AS (
    SELECT *, coalesce(dt_smena_end, TIMESTAMPTZ '2024-01-31 00:00:00+00') AS dt_until
    FROM distinct_shifts
), work AS (
    SELECT s.*, o.item_id, o.dt,
           lag(o.dt, 1, s.dt_smena_start)
               OVER (PARTITION BY s.employee_id, s.dt_smena_start ORDER BY o.dt) AS dt_before
    FROM spans s
    LEFT JOIN operations o
        ON o.employee_id = s.employee_id AND o.dt BETWEEN s.dt_smena_start AND s.dt_until
)
SELECT employee_id, dt_smena_start, dt_smena_end, count(dt) AS qty_opers,
       count(DISTINCT item_id) FILTER (item_id > 0) AS n_items,
       min(dt) AS dt_first, max(dt) AS dt_last,
       greatest(max(date_diff('second', dt_before, dt)),
                date_diff('second', coalesce(max(dt), dt_smena_start), dt_until))
           AS max_idle_seconds
FROM work
GROUP BY employee_id, dt_smena_start, dt_smena_end, dt_until
