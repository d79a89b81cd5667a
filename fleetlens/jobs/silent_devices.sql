-- with: latest
SELECT car_id, company, biz_no, plate, device_id, data_server, last_sign,
       date_diff('day', last_sign::DATE, DATE '2024-08-01')::INT AS days_silent
FROM (SELECT *, greatest(coalesce(installed_at, last_ignition_at), coalesce(last_ignition_at, installed_at)) AS last_sign FROM latest)
WHERE in_use = 1 AND coalesce(device_id, '0') <> '0' AND (last_sign IS NULL OR last_sign < TIMESTAMP '2024-07-02 00:00:00')
