-- uses: order_stage_report, stage_rules
WITH claims AS (
    SELECT position_id, priority FROM order_stage_report JOIN stage_rules USING (stage)
)
SELECT r.stage, r.priority,
       (SELECT count(*) FROM active_positions)
           - (SELECT count(*) FROM claims c WHERE c.priority < r.priority) AS n_pool,
       (SELECT count(*) FROM stage_matches m WHERE m.stage = r.stage) AS n_matching,
       (SELECT count(*) FROM stage_matches m LEFT JOIN claims c USING (position_id)
        WHERE m.stage = r.stage AND coalesce(c.priority, 10) >= r.priority) AS n_eligible,
       (SELECT count(*) FROM claims c WHERE c.priority = r.priority) AS n_claimed
FROM stage_rules r
