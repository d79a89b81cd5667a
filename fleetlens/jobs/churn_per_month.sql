-- with: contract_dates lifecycle installed status churned
SELECT end_month, false AS is_total, count(*) AS customers FROM churned WHERE end_month IS NOT NULL GROUP BY end_month
UNION ALL
SELECT NULL, true, count(*) FROM churned WHERE end_month IS NOT NULL
