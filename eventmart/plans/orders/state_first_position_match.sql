-- uses: active_positions
SELECT s.item_id, s.state_id, s.dt, p.position_id, p.status_id, p.delivery_dt, p.n_candidates
FROM item_states s
JOIN (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_candidates
    FROM active_positions
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY position_id) = 1
) p USING (item_id)
