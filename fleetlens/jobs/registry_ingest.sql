-- with: contract_dates
SELECT r.row_no, r.source_file, r.car_id, r.company, r.plate, r.in_use, r.service_type,
       coalesce(r.device_id, '0') <> '0' AS has_device, r.created_at, r.installed_at, d.contract_start, d.contract_end
FROM fleet_registry r JOIN contract_dates d ON r.row_no = d.row_no
