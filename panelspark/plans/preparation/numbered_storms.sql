-- Every storm row, with its canonical province and its month's number where it has them.
-- uses: canonical_names, month_names
SELECT cyclone_events.*, canonical AS province, number AS month_number
FROM cyclone_events
LEFT JOIN canonical_names ON affected_areas = spelling
LEFT JOIN month_names ON month IN (name, number::VARCHAR, lpad(number::VARCHAR, 2, '0'))
