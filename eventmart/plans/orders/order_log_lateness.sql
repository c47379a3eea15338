WITH changes AS (
    SELECT DISTINCT * FROM order_details
    WHERE dt > TIMESTAMPTZ '1970-01-01 00:00:00+00'
      AND dt <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
), late AS (
    SELECT dt, greatest(0, date_diff('second', dt, max(dt) OVER (
        ORDER BY log_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ))) AS lateness
    FROM changes
)
SELECT dt::DATE AS event_day, count(*) AS n_rows,
       count(*) FILTER (lateness > 60) AS n_over_minute,
       count(*) FILTER (lateness > 3600) AS n_over_hour,
       count(*) FILTER (lateness > 43200) AS n_over_12h,
       max(lateness) AS max_late_seconds
FROM late
GROUP BY ALL
