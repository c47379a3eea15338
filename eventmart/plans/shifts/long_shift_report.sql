-- uses: long_open_shifts, typical_shift_lengths, recent_operation_counts
SELECT employee_id, office_id, dt_smena_start, parent2_dept_id,
       coalesce(prodtype_id, 0) AS prodtype_id, diff_h, avg_smena_duration,
       coalesce(prodtypepart_id, 0) AS prodtypepart_id, coalesce(qty_opers, 0) AS qty_opers,
       TIMESTAMPTZ '2024-01-31 00:00:00+00' AS dt_last_load
FROM long_open_shifts
JOIN typical_shift_lengths USING (employee_id)
LEFT JOIN recent_operation_counts USING (employee_id)
