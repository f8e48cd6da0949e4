-- Monthly weather per canonical province, one row per measure.
-- uses: dated_readings, canonical_names
SELECT province, year, month,
    unnest(['tp', 'temperature_avg', 'rh']) AS measure, unnest(measures) AS observed
FROM (
    SELECT canonical AS province, year, month,
        [coalesce(sum(rain), 0), avg(temperature), avg(humidity)] AS measures
    FROM dated_readings JOIN canonical_names ON province = spelling
    GROUP BY canonical, year, month
)
