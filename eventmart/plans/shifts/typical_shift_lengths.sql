-- uses: shifts_with_departments
SELECT employee_id, count(*) AS n_shifts, round_even(avg(length_h), 0) AS avg_smena_duration,
       min(length_h) AS min_h, max(length_h) AS max_h, count(*) FILTER (length_h >= 15) AS n_long
FROM shifts_with_departments
WHERE dt_smena_end IS NOT NULL
GROUP BY employee_id
