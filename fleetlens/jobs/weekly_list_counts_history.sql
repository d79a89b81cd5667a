-- with: weekly_clean week_history
SELECT week_start,
       count(CASE WHEN installs > 0 AND prev_units = 0 THEN 1 END) AS new_customers,
       count(CASE WHEN installs > 0 AND prev_units > 0 THEN 1 END) AS expanded_customers,
       count(CASE WHEN removals > installs AND prev_units > 0 THEN 1 END) AS contracted_customers
FROM week_history GROUP BY week_start
