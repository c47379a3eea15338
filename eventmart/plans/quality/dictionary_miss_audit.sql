WITH lookups(source_column, dictionary) AS (
    VALUES ('item_locations.mx', 'storage_places'),
           ('turnstile.employee_id', 'employees'),
           ('operations.employee_id', 'employees'),
           ('operations.prodtype_id', 'prod_types'),
           ('employees.department_id', 'departments'),
           ('departments.parent_department_id', 'departments')
), used(source_column, id) AS (
    SELECT 'item_locations.mx', mx FROM item_locations
    UNION ALL SELECT 'turnstile.employee_id', employee_id FROM turnstile
    UNION ALL SELECT 'operations.employee_id', employee_id FROM operations
    UNION ALL SELECT 'operations.prodtype_id', prodtype_id FROM operations
    UNION ALL SELECT 'employees.department_id', department_id FROM employees
    UNION ALL SELECT 'departments.parent_department_id', parent_department_id FROM departments
), listed(dictionary, id, attribute) AS (
    SELECT 'storage_places', * FROM storage_places
    UNION ALL SELECT 'employees', * FROM employees
    UNION ALL SELECT 'departments', * FROM departments
    UNION ALL SELECT 'prod_types', * FROM prod_types
)
SELECT k.source_column, count(u.id) AS n_rows,
       count(u.id) FILTER (l.id IS NULL) AS missed_rows,
       count(DISTINCT u.id) FILTER (l.id IS NULL) AS missed_keys,
       count(l.id) FILTER (l.attribute IS NULL) AS null_attribute_rows
FROM lookups k
LEFT JOIN used u ON u.source_column = k.source_column AND u.id <> 0
LEFT JOIN listed l ON l.dictionary = k.dictionary AND l.id = u.id
GROUP BY k.source_column
