-- with: contract_dates lifecycle
SELECT DISTINCT company, segment FROM lifecycle
