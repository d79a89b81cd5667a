-- with: contract_dates lifecycle
WITH cars AS (
  SELECT *, replace(plate_clean, ' ', '') AS p FROM lifecycle
  QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY row_no DESC) = 1
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY p ORDER BY car_id) AS place FROM cars WHERE p <> ''
)
SELECT b.p AS plate, a.car_id AS from_car_id, b.car_id AS to_car_id, a.company AS from_company, b.company AS to_company,
       a.end_month AS left_month, b.start_month AS joined_month, coalesce(a.in_use = 1 AND b.in_use = 1, false) AS counted_twice
FROM placed a JOIN placed b ON a.p = b.p AND b.place = a.place + 1
WHERE replace(a.company, ' ', '') <> replace(b.company, ' ', '')
