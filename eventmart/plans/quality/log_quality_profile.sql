WITH logs(table_name, record) AS (
    SELECT 'order_details', to_json(t) FROM order_details t
    UNION ALL SELECT 'item_locations', to_json(t) FROM item_locations t
    UNION ALL SELECT 'item_states', to_json(t) FROM item_states t
    UNION ALL SELECT 'operations', to_json(t) FROM operations t
    UNION ALL SELECT 'turnstile', to_json(t) FROM turnstile t
), fields(table_name, column_name) AS (
    SELECT 'order_details',
           unnest(['position_id', 'log_id', 'item_id', 'status_id', 'dt', 'delivery_dt',
                   'is_marketplace'])
    UNION ALL
    SELECT 'item_locations', unnest(['item_id', 'mx', 'dt', 'isdeleted'])
    UNION ALL
    SELECT 'item_states', unnest(['item_id', 'state_id', 'dt'])
    UNION ALL
    SELECT 'operations', unnest(['item_id', 'employee_id', 'prodtype_id', 'dt'])
    UNION ALL
    SELECT 'turnstile', unnest(['employee_id', 'office_id', 'dt', 'is_in'])
), cells AS (
    SELECT *, json_extract_string(record, column_name) AS cell,
           CASE column_name WHEN 'state_id' THEN '' WHEN 'delivery_dt' THEN '1970-01-01'
                WHEN 'dt' THEN '1970-01-01 00:00:00+00' ELSE '0' END AS zero
    FROM fields LEFT JOIN logs USING (table_name)
)
SELECT table_name, column_name, count(record) AS n_rows,
       count(record) - count(DISTINCT record) AS n_repeats, count(record) - count(cell) AS n_null,
       count(*) FILTER (cell = zero) AS n_zero, count(DISTINCT cell) AS n_distinct
FROM cells
GROUP BY table_name, column_name
