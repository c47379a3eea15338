-- uses: gate_events
WITH kept AS (
    SELECT DISTINCT ON (employee_id, dt) employee_id, dt, is_in, coalesce(office_id, 0) AS office
    FROM gate_events
    WHERE dt >= TIMESTAMPTZ '2023-12-20 00:00:00+00'
    ORDER BY is_in DESC, office DESC
)
SELECT k.employee_id, k.dt AS dt_from, coalesce(n.dt, TIMESTAMPTZ '2024-01-31 00:00:00+00') AS dt_to,
       k.office AS office_id,
       CASE n.is_in WHEN 0 THEN 'complete' WHEN 1 THEN 'no_exit' ELSE 'still_inside' END
           AS interval_kind
FROM (FROM kept WHERE is_in = 1) k
ASOF LEFT JOIN kept n ON n.employee_id = k.employee_id AND k.dt < n.dt
UNION ALL
SELECT employee_id, TIMESTAMPTZ '2023-12-20 00:00:00+00', dt, office, 'already_inside'
FROM kept
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY dt) = 1 AND is_in = 0
