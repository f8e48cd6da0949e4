-- The p-value is twice the normal density's integral beyond sqrt(chi2), by the midpoint rule.
-- uses: lagged_exposure
WITH groups AS (
    SELECT lag_months, count(exposed) AS n, count(*) FILTER (exposed = 1) AS n_exposed,
        sum(drop_flag) AS drops, sum(exposed * drop_flag) AS exposed_drops,
        avg(100 * drop_flag) FILTER (exposed = 1) AS inside,
        avg(100 * drop_flag) FILTER (exposed = 0) AS outside
    FROM unnest([0, 1, 2, 3, 4]) AS lags(lag_months)
    LEFT JOIN (SELECT * FROM lagged_exposure WHERE rate_change IS NOT NULL) USING (lag_months)
    GROUP BY ALL
), tests AS (
    SELECT *, n * pow(greatest(abs(n * exposed_drops - n_exposed * drops) - n / 2, 0), 2)
        / nullif(drops * (n - drops) * n_exposed * (n - n_exposed), 0) AS statistic
    FROM groups
)
SELECT lag_months, n_exposed, n - n_exposed AS n_unexposed,
    round_even(inside, 2) AS exposed_pct, round_even(outside, 2) AS unexposed_pct,
    round_even(inside - outside, 2) AS diff_pct, round_even(statistic, 3) AS chi2,
    round_even((
        SELECT sum(exp(-pow(sqrt(statistic) + (i + 0.5) / 1000, 2) / 2)) / 1000 * sqrt(2 / pi())
        FROM range(10000) AS steps(i)
    ), 4) AS p_value
FROM tests
