-- with: weekly_clean
WITH totals AS (
  SELECT * FROM weekly_units QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY row_no DESC) = 1
), sums AS (
  SELECT source_file, count(*) AS n, sum(units) AS units, sum(share_basic) AS share_basic, sum(share_premium) AS share_premium, sum(mgmt_basic) AS mgmt_basic, sum(mgmt_1y) AS mgmt_1y, sum(mgmt_3y) AS mgmt_3y, sum(tracking) AS tracking, sum(metered) AS metered, sum(other) AS other, sum(scheduler) AS scheduler, sum(fuel) AS fuel, sum(toll) AS toll
  FROM weekly_clean GROUP BY source_file
), checked AS (
  SELECT t.source_file, t.week_start, coalesce(s.n, 0) AS customer_lines, coalesce(t.company = '합계', false) AS labelled,
         coalesce(t.units, 0) AS total_units, coalesce(s.units, 0)::BIGINT AS sum_units,
         (coalesce(t.units, 0) <> coalesce(s.units, 0))::INT
         + (coalesce(t.share_basic, 0) <> coalesce(s.share_basic, 0))::INT
         + (coalesce(t.share_premium, 0) <> coalesce(s.share_premium, 0))::INT
         + (coalesce(t.mgmt_basic, 0) <> coalesce(s.mgmt_basic, 0))::INT
         + (coalesce(t.mgmt_1y, 0) <> coalesce(s.mgmt_1y, 0))::INT
         + (coalesce(t.mgmt_3y, 0) <> coalesce(s.mgmt_3y, 0))::INT
         + (coalesce(t.tracking, 0) <> coalesce(s.tracking, 0))::INT
         + (coalesce(t.metered, 0) <> coalesce(s.metered, 0))::INT
         + (coalesce(t.other, 0) <> coalesce(s.other, 0))::INT
         + (coalesce(t.scheduler, 0) <> coalesce(s.scheduler, 0))::INT
         + (coalesce(t.fuel, 0) <> coalesce(s.fuel, 0))::INT
         + (coalesce(t.toll, 0) <> coalesce(s.toll, 0))::INT AS wrong_columns
  FROM totals t LEFT JOIN sums s ON t.source_file = s.source_file
)
SELECT *, labelled AND wrong_columns = 0 AS trusted FROM checked
