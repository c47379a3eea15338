-- uses: shifts_with_departments
SELECT (3 - grouping(parent2_dept_id) - grouping(parent_dept_id) - grouping(dept_id))::INTEGER
           AS detail_level,
       parent2_dept_id, parent_dept_id, dept_id, count(*) AS n_shifts,
       count(DISTINCT employee_id) AS n_employees, count(*) FILTER (length_h >= 15) AS n_long,
       avg(length_h) AS avg_h
FROM shifts_with_departments
WHERE dt_smena_end IS NOT NULL
GROUP BY ROLLUP (parent2_dept_id, parent_dept_id, dept_id)
HAVING count(*) > 0
