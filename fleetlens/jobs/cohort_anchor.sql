-- with: latest cards vehicle_cards valid flagged clean
SELECT min(car_id) AS anchor_car_id FROM clean
WHERE created_at >= TIMESTAMP '2024-07-01 00:00:00' AND installed_at >= TIMESTAMP '2024-07-01 00:00:00'
