-- with: weekly_clean
SELECT week_start, company, count(*) AS rows, CAST(sum(units) AS BIGINT) AS units_sum
FROM weekly_clean WHERE company IS NOT NULL GROUP BY week_start, company HAVING count(*) > 1
