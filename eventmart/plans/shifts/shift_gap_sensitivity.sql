-- uses: gate_events
WITH gaps AS (
    SELECT exit_gap_h, unnest([16, 22, 28]) AS entry_gap_h FROM unnest([5, 7, 9]) t(exit_gap_h)
), moments AS (
    SELECT employee_id, dt, sum(is_in) AS n_entries,
           lag(dt) OVER w AS dt_prev, lag(max(is_in)) OVER w AS is_in_prev,
           max(dt) OVER (PARTITION BY employee_id) AS dt_last
    FROM gate_events
    WHERE dt >= TIMESTAMPTZ '2024-01-17 00:00:00+00'
    GROUP BY employee_id, dt
    WINDOW w AS (PARTITION BY employee_id ORDER BY dt)
), starts AS (
    FROM gaps JOIN moments
        ON dt_prev IS NULL
        OR date_diff('hour', dt_prev, dt) > if(is_in_prev = 1, entry_gap_h, exit_gap_h)
    WHERE n_entries > 0
), shifts AS (
    SELECT s.exit_gap_h, s.entry_gap_h, s.employee_id, s.n_entries,
           date_diff('hour', s.dt, coalesce(min(e.dt_prev), nullif(s.dt_last, s.dt))) AS length_h,
           date_diff('hour', s.dt, (
               SELECT max(dt) FROM turnstile WHERE dt <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
           )) AS age_h
    FROM starts s
    LEFT JOIN starts e
        ON e.employee_id = s.employee_id AND e.dt_prev > s.dt
        AND e.exit_gap_h = s.exit_gap_h AND e.entry_gap_h = s.entry_gap_h
    GROUP BY s.exit_gap_h, s.entry_gap_h, s.employee_id, s.n_entries, s.dt, s.dt_last
)
SELECT exit_gap_h, entry_gap_h, coalesce(sum(n_entries), 0)::BIGINT AS n_shifts,
       coalesce(sum(n_entries) FILTER (length_h IS NULL), 0)::BIGINT AS n_open,
       coalesce(sum(n_entries) FILTER (length_h IS NULL AND age_h BETWEEN 15 AND 22), 0)::BIGINT
           AS n_alerts,
       sum(n_entries * length_h) / sum(n_entries) FILTER (length_h IS NOT NULL) AS avg_h
FROM gaps LEFT JOIN shifts USING (exit_gap_h, entry_gap_h)
GROUP BY exit_gap_h, entry_gap_h
