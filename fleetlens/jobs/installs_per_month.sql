-- with: contract_dates lifecycle installed
SELECT start_month, false AS is_total, count(in_use) AS installs FROM installed WHERE start_month IS NOT NULL GROUP BY start_month
UNION ALL
SELECT NULL, true, count(in_use) FROM installed WHERE start_month IS NOT NULL
