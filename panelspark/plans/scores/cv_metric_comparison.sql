-- uses: fold_metrics
WITH folds AS (
    SELECT run_name, repeat_no,
        unnest(['accuracy', 'f1', 'roc_auc', 'recall', 'precision']) AS metric,
        unnest([accuracy, f1, roc_auc, recall, "precision"]) AS value
    FROM fold_metrics
), repeats AS (
    SELECT run_name, repeat_no, metric, avg(value) AS value FROM folds GROUP BY ALL
)
SELECT metric,
    round_even(avg(value) FILTER (run_name = 'full'), 3) AS run_full,
    round_even(avg(value) FILTER (run_name = 'weather_only'), 3) AS run_weather_only,
    round_even(avg(value) FILTER (run_name = 'drop_5'), 3) AS run_drop_5,
    round_even(avg(value) FILTER (run_name = 'drop_15'), 3) AS run_drop_15,
    round_even(avg(value) FILTER (run_name = 'drop_20'), 3) AS run_drop_20
FROM unnest(['accuracy', 'f1', 'roc_auc', 'recall', 'precision']) AS metrics(metric)
LEFT JOIN repeats USING (metric)
GROUP BY metric
