-- Active vehicles without device, API link or exempting card, created before 2024-07-16.
SELECT * FROM vehicle_cards
WHERE in_use = 1 AND coalesce(device_id, '0') = '0' AND service_type IS DISTINCT FROM 8
  AND created_at < TIMESTAMP '2024-07-16 00:00:00'
  AND fuel_card IS DISTINCT FROM '법인(주유교통)'
  AND coalesce(toll_card, '') NOT IN ('R하이패스(일반)', 'R하이패스(SIM)')
