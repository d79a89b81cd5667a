-- with: contract_dates lifecycle
SELECT * FROM lifecycle
