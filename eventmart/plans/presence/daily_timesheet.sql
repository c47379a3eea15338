-- uses: presence_intervals
WITH pieces AS (
    SELECT *, unnest(range(date_trunc('day', dt_from), dt_to, INTERVAL 24 HOUR)) AS midnight
    FROM presence_intervals
    WHERE interval_kind = 'complete'
), work_days AS (
    SELECT employee_id, midnight::DATE AS work_day,
           sum(date_diff('second', greatest(dt_from, midnight),
                         least(dt_to, midnight + INTERVAL 24 HOUR)))::BIGINT AS inside_seconds,
           count(*) AS n_intervals
    FROM pieces
    GROUP BY 1, 2
), streaks AS (
    SELECT *, work_day - (row_number() OVER (PARTITION BY employee_id ORDER BY work_day))::INTEGER
                  AS streak
    FROM work_days
)
SELECT employee_id, work_day, inside_seconds, n_intervals,
       (sum(inside_seconds) OVER (
           PARTITION BY employee_id ORDER BY work_day RANGE INTERVAL 6 DAY PRECEDING
       ))::BIGINT AS week_seconds,
       row_number() OVER (PARTITION BY employee_id, streak ORDER BY work_day) AS streak_days
FROM streaks
