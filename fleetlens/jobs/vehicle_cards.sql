-- with: latest cards vehicle_cards
SELECT car_id, row_no, plate_clean, fuel_card, toll_card FROM vehicle_cards
