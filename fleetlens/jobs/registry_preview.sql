SELECT row_no, car_id, company, plate FROM fleet_registry ORDER BY row_no LIMIT 5
