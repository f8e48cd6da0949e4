-- Every view is rebuilt on its own, from what had come by its cutoff.
-- uses: study_months, month_names, canonical_names
WITH views AS NOT MATERIALIZED (
    SELECT year * 12 + month AS view, epoch_us(make_date(year, month, 1) + INTERVAL 1 MONTH
        + INTERVAL 30 DAY) AS cutoff
    FROM study_months
    UNION ALL SELECT 0, 9223372036854775807
), originals AS NOT MATERIALIZED (
    SELECT * FROM views JOIN dose_reports ON epoch_us(received_at) <= cutoff
), winners AS NOT MATERIALIZED (
    SELECT * FROM views JOIN dose_corrections ON epoch_us(issued_at) <= cutoff
    QUALIFY row_number() OVER (
        PARTITION BY view, report_id ORDER BY issued_at DESC, correction_id DESC) = 1
), standing AS (
    SELECT w.*, coalesce(received_at, issued_at) AS received_at
    FROM winners AS w LEFT JOIN originals USING (view, report_id)
    WHERE NOT withdrawn
    UNION ALL BY NAME
    SELECT * FROM originals ANTI JOIN winners USING (view, report_id)
), latest AS (
    SELECT view, district_id, year, number AS month, year * 12 + number AS place,
        CASE WHEN isfinite(rota1) AND rota1 > 0 THEN rota1 END AS due,
        CASE WHEN isfinite(rota2) THEN rota2 END AS given
    FROM standing JOIN month_names ON mes = name JOIN canonical_names ON province = spelling
    WHERE district_id IS NOT NULL AND year BETWEEN 2017 AND 2022
    QUALIFY row_number() OVER (
        PARTITION BY view, district_id, year, number ORDER BY received_at DESC, report_id DESC) = 1
), rated AS (
    SELECT *, given / max(due) OVER (PARTITION BY view, district_id ORDER BY place
        RANGE BETWEEN 2 PRECEDING AND 2 PRECEDING) AS rate
    FROM latest
), changed AS (
    SELECT *, rate / max(CASE WHEN rate > 0 THEN rate END) OVER (PARTITION BY view, district_id
        ORDER BY place RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) - 1 AS change
    FROM rated
), compared AS (
    SELECT district_id, year, month,
        max(rate) FILTER (view > 0) AS early_rate, max(change) FILTER (view > 0) AS early_change,
        max(rate) FILTER (view = 0) AS final_rate, max(change) FILTER (view = 0) AS final_change
    FROM changed
    WHERE view IN (0, place)
    GROUP BY ALL
)
SELECT district_id, year, month,
    CASE WHEN early_change <= -0.10::DOUBLE AND final_change <= -0.10::DOUBLE THEN 'confirmed'
        WHEN early_change <= -0.10::DOUBLE THEN 'withdrawn' ELSE 'revealed' END AS outcome,
    early_rate, early_change, final_rate, final_change
FROM compared
WHERE least(early_change, final_change) <= -0.10::DOUBLE
