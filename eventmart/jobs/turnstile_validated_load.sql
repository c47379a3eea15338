SELECT *,
       CASE WHEN employee_id IS NULL THEN 'no_employee'
            WHEN dt IS NULL OR dt <= TIMESTAMPTZ '1970-01-01 00:00:00+00' THEN 'no_time'
            WHEN dt > TIMESTAMPTZ '2024-01-31 00:00:00+00' THEN 'future_time'
            WHEN is_in IS NULL OR is_in NOT IN (0, 1) THEN 'bad_direction'
            WHEN row_number() OVER (PARTITION BY employee_id, office_id, dt, is_in) > 1 THEN 'repeat'
            ELSE 'accepted' END AS verdict
FROM turnstile
