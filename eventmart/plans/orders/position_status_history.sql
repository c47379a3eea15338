WITH changes AS (
    SELECT DISTINCT position_id, log_id, status_id, dt
    FROM order_details
    WHERE is_marketplace = 1 AND status_id IS NOT NULL
      AND dt > TIMESTAMPTZ '1970-01-01 00:00:00+00'
      AND dt <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY position_id ORDER BY log_id)
            - row_number() OVER (PARTITION BY position_id, status_id ORDER BY log_id) AS island
    FROM changes
), spells AS (
    SELECT position_id, status_id, min(log_id) AS first_log_id, count(*) AS n_rows,
           arg_min(dt, log_id) AS dt_from
    FROM islands
    GROUP BY position_id, status_id, island
)
SELECT position_id, row_number() OVER w AS spell_no, status_id, n_rows, dt_from,
       lead(dt_from) OVER w AS dt_to,
       date_diff('second', dt_from, lead(dt_from) OVER w) AS spell_seconds
FROM spells
WINDOW w AS (PARTITION BY position_id ORDER BY first_log_id)
