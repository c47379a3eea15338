SELECT employee_id, coalesce(o.prodtype_id, 0) AS prodtype_id,
       coalesce(t.prodtypepart_id, 0) AS prodtypepart_id, count(*) AS qty_opers
FROM operations o LEFT JOIN prod_types t ON t.prodtype_id = coalesce(o.prodtype_id, 0)
WHERE employee_id IS NOT NULL
  AND dt BETWEEN TIMESTAMPTZ '2024-01-26 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
GROUP BY 1, 2, 3
