-- uses: position_lifetimes
WITH endings AS (
    SELECT date_diff('hour', dt_start, coalesce(dt_closed, TIMESTAMPTZ '2024-01-31 00:00:00+00'))
               AS duration_h,
           count(dt_closed) AS n_closed,
           count(*) - count(dt_closed) AS n_censored
    FROM position_lifetimes
    GROUP BY 1
), risks AS (
    SELECT e.duration_h, sum(l.n_closed + l.n_censored)::BIGINT AS n_at_risk,
           e.n_closed, e.n_censored
    FROM endings e JOIN endings l ON l.duration_h >= e.duration_h
    GROUP BY ALL
)
SELECT *, product(1 - n_closed / n_at_risk) OVER (ORDER BY duration_h) AS open_share
FROM risks
