-- uses: item_moves
WITH RECURSIVE places AS MATERIALIZED (
    SELECT mx, sum(entered)::BIGINT AS n_in, sum(1 - entered)::BIGINT AS n_out, count(*) OVER () AS n
    FROM (SELECT from_mx AS mx, 0 AS entered FROM item_moves
          UNION ALL SELECT to_mx, 1 FROM item_moves)
    GROUP BY mx
), shares AS MATERIALIZED (
    SELECT from_mx, to_mx, 1 / n_out AS share, false AS is_dead_end, n
    FROM item_moves JOIN places ON mx = from_mx
    UNION ALL
    SELECT mx, mx, 0, n_out = 0, n FROM places
), ranks(step, mx, flow_rank) AS (
    SELECT 0, mx, 1 / n FROM places
    UNION ALL
    SELECT step + 1, to_mx,
           0.15 / n + 0.85 * (sum(flow_rank * share)
                              + sum(sum(if(is_dead_end, flow_rank, 0))) OVER () / n)
    FROM ranks JOIN shares ON from_mx = mx
    WHERE step < 20
    GROUP BY step, to_mx, n
)
SELECT mx, n_in, n_out, flow_rank FROM places JOIN ranks USING (mx) WHERE step = 20
