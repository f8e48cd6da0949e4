-- The canonical province of every spelling that has one, raw or lower-cased and stripped.
-- DuckDB has no NFKD, so this covers Latin names: accents, wide letters and the usual ligatures.
WITH RECURSIVE raw AS (
    SELECT province AS name FROM dose_reports
    UNION SELECT province FROM weather_weeks
    UNION SELECT affected_areas FROM cyclone_events
), stripped AS (
    SELECT name, regexp_replace(lower(name), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare
    FROM raw
), rules AS (
    SELECT row_number() OVER (ORDER BY rule_id) AS step, old_text, new_text
    FROM province_aliases
    WHERE old_text <> ''
), rewritten AS (
    SELECT name, bare, 0::BIGINT AS step, strip_accents(translate(
        replace(replace(bare, 'ﬁ', 'fi'), 'ﬂ', 'fl'),
        'ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ' || chr(160),
        'abcdefghijklmnopqrstuvwxyz '
    )) AS canonical
    FROM stripped
    UNION ALL
    SELECT name, bare, rules.step, replace(canonical, old_text, new_text)
    FROM rewritten JOIN rules ON rules.step = rewritten.step + 1
)
SELECT DISTINCT unnest([name, bare]) AS spelling, canonical
FROM rewritten
WHERE step = (SELECT count(*) FROM rules) AND canonical <> ''
