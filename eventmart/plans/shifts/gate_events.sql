SELECT employee_id, office_id, dt, is_in
FROM turnstile
WHERE employee_id IS NOT NULL AND is_in IN (0, 1)
  AND dt > TIMESTAMPTZ '1970-01-01 00:00:00+00'
  AND dt <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
