WITH RECURSIVE links AS (
    SELECT DISTINCT position_id, item_id FROM order_details WHERE is_marketplace = 1 AND item_id > 0
), edges AS (
    SELECT 'p' || position_id AS a, 'i' || item_id AS b FROM links
    UNION ALL
    SELECT 'i' || item_id, 'p' || position_id FROM links
), seeds AS (
    SELECT position_id
    FROM (SELECT *, min(position_id) OVER (PARTITION BY item_id) AS lowest FROM links)
    GROUP BY position_id
    HAVING min(lowest) = position_id
), reached(seed, node) AS (
    SELECT position_id, 'p' || position_id FROM seeds
    UNION
    SELECT seed, b FROM reached JOIN edges ON a = node
), labelled AS (
    SELECT l.position_id, l.item_id, min(r.seed) AS cluster_id
    FROM links l JOIN reached r ON r.node = 'p' || l.position_id
    GROUP BY ALL
), sizes AS (
    SELECT cluster_id, count(DISTINCT position_id) AS n_positions, count(DISTINCT item_id) AS n_items
    FROM labelled
    GROUP BY ALL
)
SELECT DISTINCT position_id, cluster_id, n_positions, n_items
FROM labelled JOIN sizes USING (cluster_id)
