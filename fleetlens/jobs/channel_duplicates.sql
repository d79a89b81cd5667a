SELECT company, count(*) AS rows, count(DISTINCT channel) AS channels
FROM sales_channels WHERE company IS NOT NULL GROUP BY company HAVING count(*) > 1
