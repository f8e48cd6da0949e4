WITH summary AS (
    SELECT run_name, feature, count(*) AS entries, avg(abs(amount)) AS mean_abs,
        max(abs(amount)) AS max_abs, avg((amount > 0)::INT) AS positive_share
    FROM (SELECT run_name, unnest(contributions, recursive := true) FROM score_log)
    WHERE feature IS NOT NULL AND isfinite(amount)
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY run_name ORDER BY round(mean_abs, 9) DESC, feature
)::INT AS position
FROM summary
