-- uses: past_operations
SELECT week_start, prodtypepart_id,
       (row_number() OVER (league ORDER BY qty_opers DESC, employee_id))::INTEGER AS operator_rank,
       employee_id, coalesce(department_id, 0) AS department_id, qty_opers,
       qty_opers / sum(qty_opers) OVER league AS group_share
FROM (
    SELECT date_trunc('week', dt::DATE)::DATE AS week_start, prodtypepart_id, employee_id,
           count(*) AS qty_opers
    FROM past_operations
    WHERE employee_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN employees USING (employee_id)
WINDOW league AS (PARTITION BY week_start, prodtypepart_id)
QUALIFY operator_rank <= 10
