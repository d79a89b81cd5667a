-- with: contract_dates lifecycle installed
SELECT end_month, false AS is_total, count(in_use) AS removals FROM installed WHERE end_month IS NOT NULL GROUP BY end_month
UNION ALL
SELECT NULL, true, count(in_use) FROM installed WHERE end_month IS NOT NULL
