-- with: latest cards vehicle_cards valid flagged clean
WITH starts AS (SELECT CAST(s AS DATE) AS start FROM generate_series(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 MONTH) t(s)),
anchors AS (
  SELECT s.start, (SELECT min(car_id) FROM clean c
                   WHERE c.created_at >= CAST(s.start AS TIMESTAMP) AND c.installed_at >= CAST(s.start AS TIMESTAMP)) AS anchor_car_id
  FROM starts s)
SELECT a.start, a.anchor_car_id,
       (SELECT count(*) FROM clean c WHERE c.car_id >= a.anchor_car_id) AS intake
FROM anchors a
