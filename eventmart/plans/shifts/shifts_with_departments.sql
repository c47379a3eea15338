-- uses: shift_sessions
SELECT s.*, date_diff('hour', dt_smena_start, dt_smena_end) AS length_h,
       coalesce(e.department_id, 0) AS dept_id,
       coalesce(d.parent_department_id, 0) AS parent_dept_id,
       coalesce(p.parent_department_id, 0) AS parent2_dept_id
FROM shift_sessions s
LEFT JOIN employees e USING (employee_id)
LEFT JOIN departments d ON d.department_id = coalesce(e.department_id, 0)
LEFT JOIN departments p ON p.department_id = coalesce(d.parent_department_id, 0)
