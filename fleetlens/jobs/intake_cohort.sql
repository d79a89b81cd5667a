-- with: latest cards vehicle_cards valid flagged clean cohort
SELECT car_id, row_no FROM cohort
