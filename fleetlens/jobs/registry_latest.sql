SELECT car_id, max(row_no) AS row_no FROM fleet_registry GROUP BY car_id
