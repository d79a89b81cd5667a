-- with: weekly_clean week_compare
SELECT * FROM week_compare
