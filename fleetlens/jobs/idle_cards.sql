-- with: contract_dates ended latest cards vehicle_cards
WITH cars AS (
  SELECT l.car_id, l.company, l.in_use, e.ended_at, replace(v.plate_clean, ' ', '') AS p
  FROM latest l JOIN ended e ON l.row_no = e.row_no JOIN vehicle_cards v ON l.row_no = v.row_no
), issued AS (
  SELECT 'fuel' AS card_list, row_no, card_no, plate, fuel_card AS card_kind, replace(coalesce(plate, ''), ' ', '') AS p FROM fuel_card_list
  UNION ALL
  SELECT 'toll', row_no, card_no, plate, toll_card, replace(coalesce(plate, ''), ' ', '') FROM toll_card_list
)
SELECT i.card_list, i.row_no, i.card_no, i.plate, i.card_kind,
       CASE WHEN i.p = '' THEN 'no plate' WHEN c.car_id IS NOT NULL THEN 'inactive' ELSE 'unknown' END AS reason,
       c.car_id AS last_car_id, c.company AS last_company, c.ended_at
FROM issued i
LEFT JOIN (SELECT * FROM cars QUALIFY row_number() OVER (PARTITION BY p ORDER BY car_id DESC) = 1) c ON i.p <> '' AND i.p = c.p
WHERE NOT EXISTS (SELECT 1 FROM cars a WHERE i.p <> '' AND a.p = i.p AND a.in_use = 1)
