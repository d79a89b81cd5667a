-- with: latest cards vehicle_cards valid flagged clean cohort intake_raw intake_report
SELECT channel, false AS is_total, count(plate) AS vehicles FROM intake_report GROUP BY channel
UNION ALL
SELECT NULL, true, count(plate) FROM intake_report
