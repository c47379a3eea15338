-- uses: presence_intervals
WITH hours AS (
    SELECT *, unnest(range(date_trunc('hour', dt_from), dt_to, INTERVAL 1 HOUR)) AS dt_hour
    FROM presence_intervals
    WHERE interval_kind = 'complete'
), pieces AS (
    SELECT office_id, dt_hour, employee_id, greatest(dt_from, dt_hour) AS dt_from,
           least(dt_to, dt_hour + INTERVAL 1 HOUR) AS dt_to
    FROM hours
), crowds AS (
    SELECT p.office_id, p.dt_hour, p.employee_id, p.dt_from, p.dt_to, count(*) AS inside
    FROM pieces p
    JOIN pieces q
        ON q.office_id = p.office_id AND q.dt_hour = p.dt_hour
        AND q.dt_from <= p.dt_from AND p.dt_from < q.dt_to
    GROUP BY ALL
)
SELECT office_id, dt_hour, count(DISTINCT employee_id) AS n_employees, max(inside) AS peak_inside,
       sum(date_diff('second', dt_from, dt_to))::BIGINT AS person_seconds
FROM crowds
GROUP BY ALL
