-- uses: active_positions, latest_places
SELECT a.item_id, a.position_id, a.status_id, coalesce(p.mx, 0) AS mx, a.dt, a.dt_start,
       a.delivery_dt
FROM active_positions a LEFT JOIN latest_places p USING (item_id)
