-- with: latest cards vehicle_cards valid flagged clean cohort intake_raw
SELECT car_id, company, biz_no FROM intake_raw WHERE channel IS NULL
