-- with: contract_dates lifecycle installed status
SELECT company, segment, last_end_month FROM status
