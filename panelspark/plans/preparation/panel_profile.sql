-- uses: merged_panel
SELECT coalesce(name, '') AS province, count(DISTINCT name) AS provinces, count(*) AS row_count,
    count(vaccine_drop_flag) AS labelled_rows,
    count(*) FILTER (vaccine_drop_flag = 1) AS drop_rows,
    count(*) FILTER (cyclone_exposure = 1) AS exposed_rows,
    count(*) FILTER (cyclone_lag1 = 1) AS lag1_rows
FROM (SELECT * EXCLUDE (province), province AS name FROM merged_panel)
GROUP BY ROLLUP (name)
