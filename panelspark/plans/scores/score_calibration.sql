-- uses: scored_rows
SELECT run_name, least(floor(proba * 10), 9)::INT AS band, count(*) AS row_count,
    avg(proba) AS mean_proba, avg(actual) AS observed_rate, avg(pow(proba - actual, 2)) AS brier
FROM scored_rows
GROUP BY ALL
