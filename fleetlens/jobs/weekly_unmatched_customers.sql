-- with: weekly_clean week_compare week_adjusted week_report_raw
SELECT company, curr_units, matched FROM week_report_raw WHERE channel IS NULL
