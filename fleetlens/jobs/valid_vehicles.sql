-- with: latest cards vehicle_cards valid
SELECT car_id, row_no FROM valid
