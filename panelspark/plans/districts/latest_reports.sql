-- The usable report that arrived last, per district and month.
-- uses: dated_reports, canonical_names
SELECT district_id, year, month, canonical AS province, report_id, rota1, rota2, received_at,
    count(*) OVER rivals AS versions
FROM dated_reports JOIN canonical_names ON province = spelling
WHERE district_id IS NOT NULL AND year BETWEEN 2017 AND 2022
WINDOW rivals AS (PARTITION BY district_id, year, month)
QUALIFY row_number() OVER (rivals ORDER BY received_at DESC, report_id DESC) = 1
