WITH both_reports AS (
    SELECT *, false AS rebuilt FROM shift_report_refresh
    UNION ALL SELECT *, true FROM shift_report_incremental
)
SELECT * FROM both_reports
WHERE rebuilt = (last_day(business_date)
                 = (SELECT last_day(max(business_date)) FROM shift_report_refresh))
