-- uses: scored_rows, cyclone_months
WITH distances AS (
    SELECT score_id, run_name, actual * predicted = 1 AS hit,
        CASE WHEN scored.month BETWEEN 1 AND 12
            THEN (scored.year::BIGINT - storm.year) * 12 + scored.month - storm.month END AS since
    FROM scored_rows AS scored LEFT JOIN cyclone_months AS storm USING (province)
), windows AS (
    SELECT score_id, run_name, hit,
        100 * sign(count(*) FILTER (since = 0))::INT AS concurrent,
        100 * sign(count(*) FILTER (since = 1))::INT AS lag1,
        100 * sign(count(*) FILTER (since IN (0, 1)))::INT AS either,
        100 * sign(count(*) FILTER (since IN (-1, 0, 1)))::INT AS pm1
    FROM distances
    GROUP BY ALL
)
SELECT run_name, count(*) AS total_rows, count(*) FILTER (hit) AS true_pos,
    round_even(avg(concurrent) FILTER (hit), 2) AS tp_concurrent_pct,
    round_even(avg(lag1) FILTER (hit), 2) AS tp_lag1_pct,
    round_even(avg(either) FILTER (hit), 2) AS tp_conc_or_lag1_pct,
    round_even(avg(pm1) FILTER (hit), 2) AS tp_pm1_pct,
    round_even(avg(concurrent), 2) AS all_concurrent_pct,
    round_even(avg(lag1), 2) AS all_lag1_pct,
    round_even(avg(either), 2) AS all_conc_or_lag1_pct,
    round_even(avg(pm1), 2) AS all_pm1_pct
FROM windows
GROUP BY run_name
