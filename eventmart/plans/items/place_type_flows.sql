-- uses: item_moves
SELECT dt::DATE AS move_day, from_type, to_type, count(*) AS n_moves,
       count(DISTINCT item_id) AS n_items, avg(stay_seconds) AS avg_wait_seconds
FROM item_moves
GROUP BY ALL
