-- with: weekly_clean week_compare week_adjusted
SELECT * FROM week_adjusted
