-- uses: position_status_history
SELECT status_path, n_spells, has_loop, is_closed, count(*) AS n_positions,
       count(*) / sum(count(*)) OVER () AS position_share
FROM (
    SELECT string_agg(status_id::VARCHAR, '>' ORDER BY spell_no) AS status_path,
           count(*) AS n_spells,
           count(DISTINCT status_id) < count(*) AS has_loop,
           arg_max(status_id, spell_no) IN (1, 8, 14) AS is_closed
    FROM position_status_history
    GROUP BY position_id
)
GROUP BY status_path, n_spells, has_loop, is_closed
