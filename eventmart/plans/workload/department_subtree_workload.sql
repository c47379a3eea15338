-- uses: department_ancestors
SELECT d.department_id, count(DISTINCT a.department_id) AS n_departments,
       count(DISTINCT e.employee_id) AS n_employees, count(o.employee_id) AS qty_opers,
       count(DISTINCT o.item_id) FILTER (o.item_id > 0) AS n_items
FROM departments d
JOIN department_ancestors a ON a.ancestor_id = d.department_id
LEFT JOIN employees e ON e.department_id = a.department_id
LEFT JOIN operations o ON o.employee_id = e.employee_id
GROUP BY d.department_id
