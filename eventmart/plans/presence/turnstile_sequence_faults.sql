-- uses: gate_events
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY dt, is_in, office_id) AS n
    FROM (SELECT DISTINCT employee_id, coalesce(office_id, 0) AS office_id, dt, is_in
          FROM gate_events)
)
SELECT e.office_id, e.dt::DATE AS event_day, count(*) AS n_events,
       count(*) FILTER (e.is_in = 1 AND p.is_in = 1) AS n_double_entry,
       count(*) FILTER (e.is_in = 0 AND p.is_in = 0) AS n_double_exit,
       count(*) FILTER (e.is_in = 0 AND p.is_in = 1 AND e.office_id <> p.office_id)
           AS n_other_office,
       count(*) FILTER (e.dt = p.dt) AS n_same_second
FROM numbered e LEFT JOIN numbered p ON p.employee_id = e.employee_id AND p.n = e.n - 1
GROUP BY 1, 2
