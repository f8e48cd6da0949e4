-- The ROC area comes from the rank sum of the positives.
-- uses: scored_rows
WITH ranked AS (
    SELECT *, (rank() OVER scores + count(*) OVER scores) / 2 AS mid_rank
    FROM scored_rows
    WINDOW scores AS (PARTITION BY run_name, repeat_no, fold ORDER BY proba)
), counted AS (
    SELECT run_name, repeat_no, fold, sum(mid_rank * actual) AS rank_sum,
        count(*) FILTER (actual = 0 AND predicted = 0) AS tn,
        count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
        count(*) FILTER (actual = 1 AND predicted = 0) AS fn,
        count(*) FILTER (actual = 1 AND predicted = 1) AS tp
    FROM ranked
    GROUP BY ALL
)
SELECT run_name, repeat_no, fold, tn AS true_neg, fp AS false_pos, fn AS false_neg, tp AS true_pos,
    (tp + tn) / (tn + fp + fn + tp) AS accuracy,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc,
    tp / greatest(tp + fn, 1) AS recall,
    tp / greatest(tp + fp, 1) AS "precision"
FROM counted
