SELECT 1 AS run_no, * REPLACE (business_date::TIMESTAMP AS business_date) FROM shift_report_refresh
UNION ALL
SELECT 2, * REPLACE (business_date::TIMESTAMP AS business_date) FROM shift_report_incremental
