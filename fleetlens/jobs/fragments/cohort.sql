-- Clean vehicles at or above the anchor id for start 2024-07-01.
SELECT * FROM clean
WHERE car_id >= (SELECT min(car_id) FROM clean
                 WHERE created_at >= TIMESTAMP '2024-07-01 00:00:00' AND installed_at >= TIMESTAMP '2024-07-01 00:00:00')
