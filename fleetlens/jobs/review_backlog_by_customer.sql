-- with: latest cards vehicle_cards review
SELECT company, biz_no, count(*) AS vehicles, min(created_at) AS oldest_created_at FROM review GROUP BY company, biz_no
