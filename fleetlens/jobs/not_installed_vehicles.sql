-- with: contract_dates lifecycle
SELECT row_no, car_id, company, created_at FROM lifecycle WHERE not_installed
