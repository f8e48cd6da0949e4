-- uses: district_month_panel
SELECT coalesce(panel.province, '') AS province, coalesce(panel.year, 0) AS year,
    count(*) AS district_months, count(DISTINCT district_id) AS districts,
    sum(drop_flag)::BIGINT AS drops, sum(rota1_lag2) AS doses_due, sum(rota2) AS doses_given,
    sum(rota2) / sum(rota1_lag2) AS completion_rate
FROM district_month_panel AS panel
WHERE panel.completion_rate IS NOT NULL
GROUP BY CUBE (panel.province, panel.year)
HAVING count(*) > 0
