-- with: weekly_clean week_history
SELECT * FROM week_history
