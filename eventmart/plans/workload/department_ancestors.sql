WITH RECURSIVE chains(department_id, ancestor_id, visited) AS (
    SELECT department_id, department_id, [department_id] FROM departments
    UNION ALL
    SELECT c.department_id, d.parent_department_id, list_append(c.visited, d.parent_department_id)
    FROM chains c JOIN departments d ON d.department_id = c.ancestor_id
    WHERE d.parent_department_id <> 0 AND NOT list_contains(c.visited, d.parent_department_id)
)
SELECT department_id, ancestor_id, (len(visited) - 1)::INTEGER AS distance,
       ancestor_id IN (
           SELECT department_id FROM departments WHERE coalesce(parent_department_id, 0) = 0
       ) AS is_top
FROM chains
