SELECT stored_dt::DATE AS event_day, count(*) AS n_rows,
       min(stored_dt) AS first_dt, max(stored_dt) AS last_dt,
       count(*) FILTER (coalesce(item_id, 0) = 0) AS n_no_item,
       count(*) FILTER (coalesce(employee_id, 0) = 0) AS n_no_employee,
       count(*) FILTER (coalesce(prodtype_id, 0) = 0) AS n_no_type
FROM (SELECT *, coalesce(dt, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS stored_dt FROM operations)
GROUP BY 1
