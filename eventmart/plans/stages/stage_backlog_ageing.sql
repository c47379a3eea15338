-- uses: order_stage_report
WITH aged AS (
    SELECT *, date_diff('hour', dt_stage, TIMESTAMPTZ '2024-01-31 00:00:00+00') AS age_h,
           CASE WHEN dt_stage <= TIMESTAMPTZ '1970-01-01 00:00:00+00'
                  OR dt_stage > TIMESTAMPTZ '2024-01-31 00:00:00+00' THEN 'unknown'
                WHEN age_h <= 23 THEN 'h0_23'
                WHEN age_h <= 71 THEN 'h24_71'
                WHEN age_h <= 167 THEN 'h72_167'
                ELSE 'h168_plus' END AS age_band
    FROM order_stage_report
)
SELECT stage, age_band, count(*) AS n_positions,
       count(*) FILTER (delivery_dt > DATE '1970-01-01' AND delivery_dt < DATE '2024-01-31')
           AS n_overdue,
       count(*) FILTER (mx = 0) AS n_unlocated,
       count(*) / sum(count(*)) OVER (PARTITION BY stage) AS stage_share
FROM aged
GROUP BY stage, age_band
