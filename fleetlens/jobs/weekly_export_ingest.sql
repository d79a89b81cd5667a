-- with: weekly_clean
SELECT * FROM weekly_clean
