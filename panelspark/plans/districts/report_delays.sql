-- uses: dated_reports, cyclone_months
WITH first_reports AS (
    SELECT canonical AS province, year, month,
        make_timestamp(epoch_us(received_at))::DATE - last_day(make_date(year, month, 1)) AS days
    FROM dated_reports JOIN canonical_names ON province = spelling
    WHERE district_id IS NOT NULL AND year BETWEEN 2017 AND 2022
    QUALIFY row_number() OVER (
        PARTITION BY district_id, year, month ORDER BY received_at, report_id
    ) = 1
)
SELECT year, coalesce(hit.cyclone_exposure, 0) AS cyclone_exposure, count(*) AS reports,
    100 * avg((days > 30)::INT) AS late_pct, avg(days) AS mean_days, median(days) AS median_days
FROM first_reports LEFT JOIN cyclone_months AS hit USING (province, year, month)
GROUP BY ALL
