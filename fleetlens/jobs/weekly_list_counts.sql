-- with: weekly_clean week_compare week_adjusted week_report_raw week_report
SELECT count(CASE WHEN installs > 0 AND prev_units = 0 THEN company END) AS new_customers,
       count(CASE WHEN installs > 0 AND prev_units > 0 THEN company END) AS expanded_customers,
       count(CASE WHEN removals > installs AND prev_units > 0 THEN company END) AS contracted_customers
FROM week_report
