-- with: latest cards vehicle_cards review
SELECT car_id, row_no, created_at FROM review
