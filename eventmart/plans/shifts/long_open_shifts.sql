-- uses: shifts_with_departments
SELECT * FROM (
    SELECT employee_id, office_id, dt_smena_start,
           date_diff('hour', dt_smena_start, (
               SELECT max(dt) FROM turnstile WHERE dt <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
           )) AS diff_h,
           dept_id, parent_dept_id, parent2_dept_id
    FROM shifts_with_departments
    WHERE dt_smena_end IS NULL
)
WHERE diff_h BETWEEN 15 AND 22
