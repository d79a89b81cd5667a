-- with: weekly_clean week_compare week_adjusted
SELECT CAST(sum(curr_units) AS BIGINT) AS total_curr_units, CAST(sum(prev_units) AS BIGINT) AS total_prev_units FROM week_adjusted
