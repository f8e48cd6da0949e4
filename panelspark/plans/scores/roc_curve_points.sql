-- uses: scored_rows
WITH counted AS (
    SELECT run_name, n::INT AS cutoff_pct,
        count(*) FILTER (actual = 0 AND proba < n / 100) AS true_neg,
        count(*) FILTER (actual = 0 AND proba >= n / 100) AS false_pos,
        count(*) FILTER (actual = 1 AND proba < n / 100) AS false_neg,
        count(*) FILTER (actual = 1 AND proba >= n / 100) AS true_pos
    FROM scored_rows, range(101) AS cutoffs(n)
    GROUP BY ALL
)
SELECT *,
    true_pos / greatest(true_pos + false_neg, 1) AS recall,
    false_pos / greatest(false_pos + true_neg, 1) AS false_pos_rate,
    true_pos / greatest(true_pos + false_pos, 1) AS "precision",
    2 * true_pos / greatest(2 * true_pos + false_pos + false_neg, 1) AS f1
FROM counted
