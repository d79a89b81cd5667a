-- with: weekly_clean week_compare week_adjusted week_report_raw week_report
SELECT * FROM week_report WHERE installs > 0 AND prev_units > 0
