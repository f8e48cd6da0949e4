-- uses: province_calendar, cyclone_months
WITH exposure AS (
    SELECT province, year, month, coalesce(cyclone_exposure, 0) AS cyclone_exposure
    FROM province_calendar LEFT JOIN cyclone_months USING (province, year, month)
)
SELECT *,
    lag(cyclone_exposure, 1, 0) OVER series AS cyclone_lag1,
    lag(cyclone_exposure, 2, 0) OVER series AS cyclone_lag2,
    lag(cyclone_exposure, 3, 0) OVER series AS cyclone_lag3,
    lag(cyclone_exposure, 4, 0) OVER series AS cyclone_lag4,
    lead(cyclone_exposure, 1, 0) OVER series AS cyclone_lead1,
    max(cyclone_exposure) OVER (series ROWS 1 PRECEDING) AS cyclone_conc_or_lag1,
    max(cyclone_exposure) OVER (series ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS cyclone_pm1
FROM exposure
WINDOW series AS (PARTITION BY province ORDER BY year, month)
