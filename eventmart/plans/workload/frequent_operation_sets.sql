-- uses: past_operations
WITH done AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY employee_id, dt::DATE) AS work_day, prodtype_id AS t
    FROM past_operations
    WHERE employee_id IS NOT NULL AND prodtype_id IS NOT NULL
), subsets AS (
    SELECT [t] AS members FROM done
    UNION ALL
    SELECT [a.t, b.t] FROM done a JOIN done b ON b.work_day = a.work_day AND b.t > a.t
    UNION ALL
    SELECT [a.t, b.t, c.t]
    FROM done a
    JOIN done b ON b.work_day = a.work_day AND b.t > a.t
    JOIN done c ON c.work_day = b.work_day AND c.t > b.t
), frequent AS (
    SELECT members, count(*) AS n_work_days, count(*) / (SELECT max(work_day) FROM done) AS support
    FROM subsets
    GROUP BY members
    HAVING count(*) >= 2 AND count(*) * 1000 >= (SELECT max(work_day) FROM done)
)
SELECT array_to_string(f.members, ',') AS type_set, len(f.members)::INTEGER AS set_size,
       f.n_work_days, f.support, f.support / product(s.support) AS lift
FROM frequent f JOIN frequent s ON len(s.members) = 1 AND list_contains(f.members, s.members[1])
GROUP BY f.members, f.n_work_days, f.support
