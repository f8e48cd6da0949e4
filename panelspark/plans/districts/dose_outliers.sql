-- uses: latest_reports
SELECT *, median(doses) OVER history AS usual_doses, doses / median(doses) OVER history AS ratio
FROM (
    SELECT district_id, year, month, province, report_id,
        unnest(['rota1', 'rota2']) AS dose, unnest([rota1, rota2]) AS doses
    FROM latest_reports
)
WINDOW history AS (PARTITION BY district_id, dose)
QUALIFY usual_doses > 0 AND ratio >= 5
