-- uses: district_month_panel, cyclone_months
SELECT year, month,
    row_number() OVER (PARTITION BY year, month ORDER BY rate_change, district_id)::INT AS position,
    district_id, province, completion_rate, rate_change,
    coalesce(cyclone_exposure, 0) AS cyclone_exposure
FROM district_month_panel LEFT JOIN cyclone_months USING (province, year, month)
WHERE drop_flag = 1
QUALIFY position <= 10
