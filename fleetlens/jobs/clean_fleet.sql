-- with: latest cards vehicle_cards valid flagged clean
SELECT car_id, row_no, plate_clean, company, biz_no, created_at, installed_at FROM clean
