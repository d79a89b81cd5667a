-- Last registry row of every vehicle id.
SELECT * FROM fleet_registry QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY row_no DESC) = 1
