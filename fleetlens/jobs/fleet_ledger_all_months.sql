-- with: contract_dates lifecycle installed flows ledgers_all_months
SELECT * FROM ledgers_all_months WHERE segment = 'all'
