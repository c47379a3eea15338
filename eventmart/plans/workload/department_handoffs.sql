-- uses: past_operations
SELECT from_dept_id, to_dept_id, count(*) AS n_handoffs, count(DISTINCT item_id) AS n_items,
       avg(wait_seconds) AS avg_wait_seconds
FROM (
    SELECT item_id, lag(coalesce(department_id, 0)) OVER w AS from_dept_id,
           coalesce(department_id, 0) AS to_dept_id,
           date_diff('second', lag(dt) OVER w, dt) AS wait_seconds
    FROM past_operations LEFT JOIN employees USING (employee_id)
    WHERE item_id > 0 AND employee_id IS NOT NULL
    WINDOW w AS (PARTITION BY item_id ORDER BY dt, employee_id)
    QUALIFY employee_id <> lag(employee_id) OVER w
)
GROUP BY ALL
