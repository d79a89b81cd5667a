-- with: contract_dates ended lifecycle
WITH spans AS (
  SELECT r.company, r.contract_no,
         CASE WHEN r.created_at > r.installed_at AND r.installed_at > TIMESTAMP '2016-12-31 00:00:00' THEN r.installed_at ELSE r.created_at END::DATE AS first,
         CASE WHEN r.in_use = 1 THEN DATE '2024-08-01' WHEN e.ended_at IS NOT NULL THEN least(e.ended_at::DATE, DATE '2024-08-01') END AS last
  FROM (SELECT * FROM fleet_registry QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY row_no DESC) = 1) r
  JOIN lifecycle l ON r.row_no = l.row_no JOIN ended e ON r.row_no = e.row_no
  WHERE NOT l.not_installed AND r.in_use IN (0, 1)
), days AS (
  SELECT company, contract_no, row_number() OVER () AS vehicle, unnest(generate_series(first::TIMESTAMP, last::TIMESTAMP - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day
  FROM spans WHERE first < last
)
SELECT company, contract_no, strftime(day, '%Y%m') AS month, count(DISTINCT vehicle) AS vehicles, count(*) AS vehicle_days
FROM days GROUP BY ALL
