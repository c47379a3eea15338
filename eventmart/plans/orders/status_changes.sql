-- uses: position_status_history
SELECT a.position_id, a.status_id AS from_status, b.status_id AS to_status,
       a.spell_seconds AS duration
FROM position_status_history a
JOIN position_status_history b ON b.position_id = a.position_id AND b.spell_no = a.spell_no + 1
