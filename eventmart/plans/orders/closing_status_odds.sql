-- uses: active_positions, status_changes
WITH RECURSIVE chances AS (
    SELECT from_status, to_status,
           count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS chance
    FROM status_changes
    WHERE from_status NOT IN (1, 8, 14)
    GROUP BY from_status, to_status
    UNION ALL
    VALUES (1, 1, 1), (8, 8, 1), (14, 14, 1)
), walks(origin, step, status_id, chance) AS (
    SELECT DISTINCT status_id, 0, status_id, 1::DOUBLE FROM active_positions
    UNION ALL
    SELECT w.origin, w.step + 1, c.to_status, sum(w.chance * c.chance)
    FROM walks w JOIN chances c ON c.from_status = w.status_id
    WHERE w.step < 30
    GROUP BY w.origin, w.step, c.to_status
)
SELECT p.position_id, p.status_id,
       coalesce(sum(w.chance) FILTER (w.status_id = 1), 0) AS p_status_1,
       coalesce(sum(w.chance) FILTER (w.status_id = 8), 0) AS p_status_8,
       coalesce(sum(w.chance) FILTER (w.status_id = 14), 0) AS p_status_14
FROM active_positions p
LEFT JOIN walks w ON w.origin = p.status_id AND w.step = 30
GROUP BY p.position_id, p.status_id
