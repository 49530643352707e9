SELECT * FROM shift_report_refresh
