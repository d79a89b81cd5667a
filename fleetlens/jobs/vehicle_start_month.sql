-- with: contract_dates lifecycle
SELECT row_no, not_installed, start_month FROM lifecycle
