-- with: latest cards vehicle_cards valid flagged
SELECT car_id, row_no, plate, plate_clean FROM flagged WHERE conflict
