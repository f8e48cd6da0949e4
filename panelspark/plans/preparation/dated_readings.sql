-- The valid weekly readings, in the month of their Monday and with only finite measures.
WITH valid AS (
    SELECT *, make_date(year, 1, 1) AS new_year
    FROM weather_weeks
    WHERE province IS NOT NULL AND year BETWEEN 1000 AND 9999 AND week BETWEEN 0 AND 53
), dated AS (
    SELECT *, new_year + (CASE
        WHEN week = 0 THEN 1 - isodow(new_year)
        ELSE (8 - isodow(new_year)) % 7 + 7 * (week - 1)
    END)::INT AS monday
    FROM valid
)
SELECT regexp_replace(lower(province), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS province,
    year(monday)::INT AS year, month(monday)::INT AS month, monday, received_at, tmin, tmax,
    CASE WHEN isfinite(tp) THEN tp END AS rain,
    CASE WHEN isfinite(tmin) AND isfinite(tmax) THEN (tmin + tmax) / 2 END AS temperature,
    CASE WHEN isfinite(rh) THEN rh END AS humidity
FROM dated
