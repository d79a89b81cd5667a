-- with: latest cards vehicle_cards valid flagged clean cohort intake_raw intake_report
SELECT company, channel, false AS is_total, count(plate) AS vehicles FROM intake_report WHERE company IS NOT NULL GROUP BY company, channel
UNION ALL
SELECT NULL, NULL, true, count(plate) FROM intake_report WHERE company IS NOT NULL
