-- uses: entry_previous_event
WITH starts AS (
    SELECT DISTINCT employee_id, coalesce(office_id, 0) AS office_id, dt
    FROM entry_previous_event
    WHERE starts_shift
), followed AS (
    SELECT s.office_id, n.is_in,
           date_diff('hour', s.dt, coalesce(n.dt, TIMESTAMPTZ '2024-01-31 00:00:00+00')) AS open_h
    FROM starts s
    ASOF LEFT JOIN (SELECT employee_id, dt, min(is_in) AS is_in FROM gate_events GROUP BY ALL) n
        ON n.employee_id = s.employee_id AND s.dt < n.dt
)
SELECT office_id, count(*) AS n_alerts,
       count(*) FILTER (is_in = 0 AND open_h <= 22) AS n_confirmed,
       count(*) FILTER (is_in = 1 OR open_h > 22) AS n_missed_reads,
       count(*) FILTER (is_in IS NULL AND open_h <= 22) AS n_still_open
FROM followed
WHERE open_h >= 15
GROUP BY office_id
