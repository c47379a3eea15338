-- uses: stage_matches, located_positions
WITH after_9 AS (
    SELECT DISTINCT ON (item_id) * FROM stage_matches WHERE stage = 9 ORDER BY position_id
), after_8 AS (
    FROM after_9
    UNION ALL (
        SELECT DISTINCT ON (item_id) * FROM stage_matches ANTI JOIN after_9 USING (position_id)
        WHERE stage = 8 ORDER BY position_id
    )
), after_3 AS (
    FROM after_8
    UNION ALL
    FROM stage_matches ANTI JOIN after_8 USING (position_id) WHERE stage IN (7, 3)
), after_6 AS (
    FROM after_3
    UNION ALL (
        SELECT DISTINCT ON (item_id) * FROM stage_matches ANTI JOIN after_3 USING (position_id)
        WHERE stage = 6 ORDER BY dt_start DESC, position_id
    )
), after_5 AS (
    FROM after_6
    UNION ALL (
        SELECT DISTINCT ON (item_id) * FROM stage_matches ANTI JOIN after_6 USING (position_id)
        WHERE stage = 5 ORDER BY dt_start DESC, position_id
    )
), claimed AS (
    FROM after_5
    UNION ALL
    FROM stage_matches ANTI JOIN after_5 USING (position_id) WHERE stage IN (4, 2, 1)
)
SELECT p.item_id, position_id, p.mx, c.stage, c.dt_stage, p.delivery_dt
FROM claimed c JOIN located_positions p USING (position_id)
