-- uses: district_month_panel, cyclone_months
WITH drops AS (
    SELECT *, lag(completion_rate) OVER (PARTITION BY district_id ORDER BY year, month) AS rate_before
    FROM district_month_panel
    QUALIFY drop_flag = 1
)
SELECT district_id, year, month, province, rate_before, completion_rate, (
    SELECT min(later.year * 12 + later.month)
    FROM district_month_panel AS later
    WHERE later.district_id = drops.district_id
        AND later.year * 12 + later.month > drops.year * 12 + drops.month
        AND later.completion_rate >= drops.rate_before
) - (year * 12 + month) AS months_to_recover, coalesce(cyclone_exposure, 0) AS cyclone_exposure
FROM drops LEFT JOIN cyclone_months USING (province, year, month)
