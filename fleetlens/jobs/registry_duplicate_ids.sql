SELECT car_id, row_no FROM fleet_registry
QUALIFY row_no < max(row_no) OVER (PARTITION BY car_id)
