-- The p-value is twice the normal density's integral beyond sqrt(chi2), by the midpoint rule.
-- uses: missingness_tables
WITH cells AS (
    SELECT window_name,
        sum(row_count * missing * exposed)::DOUBLE AS a,
        sum(row_count * (1 - missing) * exposed)::DOUBLE AS b,
        sum(row_count * missing * (1 - exposed))::DOUBLE AS c,
        sum(row_count * (1 - missing) * (1 - exposed))::DOUBLE AS d,
        sum(row_count)::DOUBLE AS n
    FROM missingness_tables
    WHERE definition = 'flag'
    GROUP BY ALL
), tests AS (
    SELECT *, 100 * a / nullif(a + b, 0) AS exposed, 100 * c / nullif(c + d, 0) AS unexposed,
        n * pow(greatest(abs(a * d - b * c) - n / 2, 0), 2)
            / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS statistic
    FROM cells
)
SELECT window_name, (a + b)::BIGINT AS n_exposed, (c + d)::BIGINT AS n_unexposed,
    round_even(exposed, 2) AS exposed_pct, round_even(unexposed, 2) AS unexposed_pct,
    round_even(exposed - unexposed, 2) AS diff_pct, round_even(statistic, 3) AS chi2,
    round_even((
        SELECT sum(exp(-pow(sqrt(statistic) + (i + 0.5) / 1000, 2) / 2)) / 1000 * sqrt(2 / pi())
        FROM range(10000) AS steps(i)
    ), 4) AS p_value
FROM tests
