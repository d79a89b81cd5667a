-- with: contract_dates lifecycle installed
SELECT segment, count(CASE WHEN in_use = 1 THEN 1 END) AS active, count(CASE WHEN in_use = 0 THEN 1 END) AS retired,
       count(CASE WHEN in_use IS NULL OR in_use NOT IN (0, 1) THEN 1 END) AS other
FROM installed GROUP BY segment
