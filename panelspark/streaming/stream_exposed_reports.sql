-- uses: dated_reports, cyclone_months
WITH matches AS (
    SELECT report_id, storm.province, report.year, report.month,
        (report.year - storm.year) * 12 + report.month - storm.month AS since,
        (rota1 IS NULL OR rota2 IS NULL)::INT AS rota_data_missing
    FROM dated_reports AS report
    JOIN canonical_names ON report.province = spelling
    JOIN cyclone_months AS storm ON storm.province = canonical
)
SELECT report_id, province, year, month, 1 - min(since) AS cyclone_exposure,
    max(since) AS cyclone_lag1, rota_data_missing
FROM matches
WHERE since IN (0, 1)
GROUP BY ALL
