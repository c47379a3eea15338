-- uses: item_moves
WITH RECURSIVE places AS (
    SELECT from_mx AS mx, from_type AS mx_type_id FROM item_moves
    UNION SELECT to_mx, to_type FROM item_moves
), routes AS MATERIALIZED (
    SELECT DISTINCT from_mx, to_mx FROM item_moves
), reached(mx, n_hops, target_mx) USING KEY (mx) AS (
    SELECT mx, 0, mx FROM places WHERE mx_type_id IN (1106, 1107)
    UNION ALL
    SELECT from_mx, min(n_hops) + 1, min(target_mx)
    FROM reached JOIN routes ON to_mx = mx
    WHERE from_mx NOT IN (SELECT mx FROM recurring.reached)
    GROUP BY from_mx
)
SELECT mx, n_hops, target_mx FROM places LEFT JOIN reached USING (mx)
