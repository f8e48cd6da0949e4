-- uses: merged_panel
WITH flags AS (
    SELECT
        [
            coalesce(rota_data_missing, 0),
            (completion_rate IS NULL)::INT,
            (rota1 + rota2 + rota1_lag2 + rota2_lag1 IS NULL)::INT
        ] AS is_missing,
        [
            cyclone_exposure,
            cyclone_lag1,
            max(cyclone_exposure) OVER (
                PARTITION BY province ORDER BY year, month, seq
                ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING
            )
        ] AS is_exposed
    FROM merged_panel
)
SELECT ['flag', 'rate', 'columns'][d] AS definition, ['concurrent', 'lag1', 'pm1'][w] AS window_name,
    m::INT AS missing, e::INT AS exposed,
    coalesce(sum(n) FILTER (is_missing[d] = m AND is_exposed[w] = e), 0)::BIGINT AS row_count
FROM range(1, 4) AS definitions(d), range(1, 4) AS windows(w), range(2) AS ms(m), range(2) AS es(e)
LEFT JOIN (SELECT is_missing, is_exposed, count(*) AS n FROM flags GROUP BY ALL) ON true
GROUP BY ALL
