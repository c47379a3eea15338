SELECT o.*, coalesce(t.prodtypepart_id, 0) AS prodtypepart_id
FROM operations o LEFT JOIN prod_types t USING (prodtype_id)
WHERE dt > TIMESTAMPTZ '1970-01-01 00:00:00+00'
  AND dt <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
