-- uses: latest_places, latest_states, latest_operations
SELECT item_id, coalesce(p.mx, 0) AS mx, coalesce(t.mx_type_id, 0) AS mx_type_id, p.dt AS dt_place,
       s.state_id, s.dt AS dt_state, coalesce(o.prodtype_id, 0) AS prodtype_id, o.dt AS dt_operation
FROM (
    SELECT item_id FROM item_locations
    UNION SELECT item_id FROM item_states
    UNION SELECT item_id FROM operations
) i
LEFT JOIN latest_places p USING (item_id)
LEFT JOIN latest_states s USING (item_id)
LEFT JOIN latest_operations o USING (item_id)
LEFT JOIN storage_places t ON t.mx = p.mx
WHERE item_id > 0
