-- uses: pooled_weather, study_months
WITH wanted AS (
    SELECT * FROM (SELECT DISTINCT province, measure FROM pooled_weather), study_months
), distances AS (
    SELECT wanted.*, observed,
        abs((wanted.year - seen.year) * 12 + wanted.month - seen.month) AS distance
    FROM wanted LEFT JOIN (
        SELECT * FROM pooled_weather WHERE observed IS NOT NULL AND year BETWEEN 2017 AND 2022
    ) AS seen USING (province, measure)
), nearest AS (
    SELECT * FROM distances
    QUALIFY rank() OVER (PARTITION BY province, measure, year, month ORDER BY distance) = 1
)
SELECT province, year, month, measure, avg(observed) AS value, min(distance) AS fill_round
FROM nearest
GROUP BY ALL
