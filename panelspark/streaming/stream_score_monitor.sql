-- uses: scored_rows
SELECT log.run_name, make_timestamp(epoch_us(log.scored_at))::DATE AS scored_on,
    count(*) - count(predicted) AS skipped,
    count(*) FILTER (scored.actual = 0 AND predicted = 0) AS true_neg,
    count(*) FILTER (scored.actual = 0 AND predicted = 1) AS false_pos,
    count(*) FILTER (scored.actual = 1 AND predicted = 0) AS false_neg,
    count(*) FILTER (scored.actual = 1 AND predicted = 1) AS true_pos,
    avg((scored.actual = predicted)::INT) AS accuracy, avg(scored.proba) AS mean_proba
FROM score_log AS log LEFT JOIN scored_rows AS scored USING (score_id)
GROUP BY ALL
