-- Each district-month once per lag, with whether a storm hit its province that much earlier.
-- uses: district_month_panel, cyclone_months
SELECT panel.*, n::INT AS lag_months, coalesce(cyclone_exposure, 0) AS exposed
FROM district_month_panel AS panel CROSS JOIN range(5) AS lags(n)
LEFT JOIN cyclone_months AS hit
    ON hit.province = panel.province
    AND hit.year * 12 + hit.month = panel.year * 12 + panel.month - n
