-- uses: shift_sessions
SELECT DISTINCT employee_id, dt_smena_start, dt_smena_end FROM shift_sessions
