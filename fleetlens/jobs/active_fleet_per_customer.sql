-- with: contract_dates lifecycle installed
SELECT company, false AS is_total, count(plate) AS vehicles FROM installed WHERE in_use = 1 GROUP BY company
UNION ALL
SELECT NULL, true, count(plate) FROM installed WHERE in_use = 1
