-- uses: latest_reports
SELECT * FROM latest_reports
