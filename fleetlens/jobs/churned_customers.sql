-- with: contract_dates lifecycle installed status churned
SELECT * FROM churned ORDER BY end_month ASC NULLS LAST, company ASC
