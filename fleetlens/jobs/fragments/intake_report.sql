-- Monthly intake report columns with defaults.
SELECT company, biz_no, rp_code, contract_no, car_id, plate_clean AS plate, model, fuel_type, created_at, installed_at,
       coalesce(device_id, '0') AS device_id, coalesce(service_name, '-') AS service_name, data_server,
       coalesce(channel, '일반') AS channel, owner, coalesce(lead_source, '-') AS lead_source
FROM intake_raw
