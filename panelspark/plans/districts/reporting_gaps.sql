-- uses: district_month_panel, cyclone_months
WITH gaps AS (
    SELECT district_id,
        (make_date(year, month, 1) + INTERVAL 1 MONTH)::DATE AS first_month,
        (lead(make_date(year, month, 1)) OVER series - INTERVAL 1 MONTH)::DATE AS last_month,
        province
    FROM district_month_panel
    WHERE reported = 1
    WINDOW series AS (PARTITION BY district_id ORDER BY year, month)
)
SELECT *, (date_diff('month', first_month, last_month) + 1)::INT AS months, (
    SELECT count(*) FROM cyclone_months AS hit
    WHERE hit.province = gaps.province
        AND make_date(hit.year, hit.month, 1) BETWEEN first_month AND last_month
)::INT AS exposed_months
FROM gaps
WHERE first_month <= last_month
