-- with: contract_dates lifecycle installed status
SELECT company, segment, retired, active FROM status
