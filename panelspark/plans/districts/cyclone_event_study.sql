-- uses: district_month_panel, cyclone_months
WITH pairs AS (
    SELECT (panel.year - hit.year) * 12 + panel.month - hit.month AS n,
        reported AS has_report, drop_flag, completion_rate
    FROM district_month_panel AS panel JOIN cyclone_months AS hit USING (province)
)
SELECT n::INT AS offset_months, count(has_report) AS district_months,
    count(*) FILTER (has_report = 1) AS reported, count(*) FILTER (drop_flag = 1) AS drops,
    avg(completion_rate) AS mean_rate, median(completion_rate) AS median_rate
FROM range(-4, 5) AS offsets(n) LEFT JOIN pairs USING (n)
GROUP BY ALL
