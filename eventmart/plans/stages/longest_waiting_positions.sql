-- uses: order_stage_report
SELECT stage,
       (row_number() OVER (PARTITION BY stage ORDER BY dt_stage, position_id))::INTEGER AS wait_rank,
       position_id, item_id, mx, dt_stage, delivery_dt,
       date_diff('hour', dt_stage, TIMESTAMPTZ '2024-01-31 00:00:00+00') AS wait_h
FROM order_stage_report
WHERE dt_stage > TIMESTAMPTZ '1970-01-01 00:00:00+00'
  AND dt_stage <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
QUALIFY wait_rank <= 100
