-- uses: order_stage_report
SELECT position_id, item_id, status_id, mx, dt, dt_start, delivery_dt,
       position_id IN (SELECT position_id FROM stage_matches) AS lost_to_sibling
FROM located_positions ANTI JOIN order_stage_report USING (position_id)
