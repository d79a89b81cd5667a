-- with: contract_dates lifecycle installed flows ledgers
SELECT * FROM ledgers WHERE segment = 'all'
