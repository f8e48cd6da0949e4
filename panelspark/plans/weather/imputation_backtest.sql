-- uses: pooled_weather
WITH seen AS (
    SELECT *, year * 12 + month AS n
    FROM pooled_weather
    WHERE observed IS NOT NULL AND year BETWEEN 2017 AND 2022
), guessed AS (
    SELECT measure, hidden.observed, [
        avg(other.observed) FILTER (abs(other.n - hidden.n) = 1),
        avg(other.observed),
        avg(other.observed) FILTER (other.month = hidden.month)
    ] AS guesses
    FROM seen AS hidden JOIN seen AS other USING (province, measure)
    WHERE other.n <> hidden.n
    GROUP BY province, measure, hidden.n, hidden.observed
), errors AS (
    SELECT measure, unnest(['neighbours', 'province', 'season']) AS method,
        unnest(guesses) - observed AS error
    FROM guessed
    WHERE list_count(guesses) = 3
)
SELECT measure, method, count(*) AS months, avg(abs(error)) AS mean_abs_error,
    sqrt(avg(error * error)) AS rms_error
FROM errors
GROUP BY ALL
