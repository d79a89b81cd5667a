-- with: latest cards vehicle_cards valid flagged clean cohort intake_raw intake_report
SELECT * FROM intake_report
