-- Every canonical province of any source, in every month of the study.
-- uses: dated_reports, dated_readings, placed_storms, study_months
SELECT province, year, month
FROM study_months, (
    SELECT canonical AS province FROM dated_reports JOIN canonical_names ON province = spelling
    UNION SELECT canonical FROM dated_readings JOIN canonical_names ON province = spelling
    UNION SELECT province FROM placed_storms
)
