-- with: contract_dates lifecycle installed flows ledgers
SELECT month, installs AS value, cumulative FROM ledgers
WHERE segment = 'all' AND NOT is_total AND CAST(substr(month, 1, 4) AS INTEGER) BETWEEN 2019 AND 2021
