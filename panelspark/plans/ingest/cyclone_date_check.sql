-- uses: numbered_storms
WITH entries AS (
    SELECT DISTINCT event_name, period_of_occurring, landfall, month, year, month_number,
        regexp_extract(
            period_of_occurring,
            '^(\d\d?)(?: ([A-Z][a-z]+)(?: (\d{4}))?)? to (\d\d?) ([A-Z][a-z]+) (\d{4})$',
            ['d1', 'm1', 'y1', 'd2', 'm2', 'y2']
        ) AS p
    FROM numbered_storms
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(landfall, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(landfall, '%m/%d/%Y')::DATE END AS landfall_date,
        try_strptime(
            concat_ws(' ', p.d1, coalesce(nullif(p.m1, ''), p.m2), coalesce(nullif(p.y1, ''), p.y2)),
            '%d %B %Y'
        )::DATE AS first_day,
        try_strptime(concat_ws(' ', p.d2, p.m2, p.y2), '%d %B %Y')::DATE AS last_day
    FROM entries
)
SELECT event_name, period_of_occurring, landfall, month, year, landfall_date,
    CASE WHEN first_day <= last_day THEN first_day END AS start_date,
    CASE WHEN first_day <= last_day THEN last_day END AS end_date,
    CASE WHEN year BETWEEN 1000 AND 9999
        THEN year(landfall_date) * 12 + month(landfall_date) = year * 12 + month_number
    END AS month_agrees,
    CASE WHEN first_day <= last_day THEN landfall_date BETWEEN first_day AND last_day END AS in_period
FROM parsed
