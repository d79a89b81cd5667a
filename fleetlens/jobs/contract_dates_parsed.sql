-- with: contract_dates
SELECT * FROM contract_dates
