-- uses: status_changes
SELECT from_status, to_status, n_changes, n_positions,
       n_changes / sum(n_changes) OVER (PARTITION BY from_status) AS from_share,
       n_backward,
       durations[(len(durations) * 50 + 99) // 100] AS p50_seconds,
       durations[(len(durations) * 90 + 99) // 100] AS p90_seconds
FROM (
    SELECT from_status, to_status, count(*) AS n_changes,
           count(DISTINCT position_id) AS n_positions,
           count(*) FILTER (duration < 0) AS n_backward,
           list(duration ORDER BY duration) FILTER (duration >= 0) AS durations
    FROM status_changes
    GROUP BY ALL
)
