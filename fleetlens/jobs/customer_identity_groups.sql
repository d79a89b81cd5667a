-- with: weekly_clean
WITH RECURSIVE pairs AS (
  SELECT DISTINCT company, biz_no FROM (
    SELECT company, biz_no FROM fleet_registry UNION ALL
    SELECT company, biz_no FROM weekly_clean UNION ALL
    SELECT company, biz_no FROM sales_channels) s WHERE company IS NOT NULL),
hubs AS (
  SELECT biz_no, min(company) AS hub FROM pairs WHERE biz_no IS NOT NULL AND biz_no <> '-' GROUP BY biz_no),
edges AS (
  SELECT DISTINCT p.company AS src, h.hub AS dst FROM pairs p JOIN hubs h ON p.biz_no = h.biz_no
  UNION
  SELECT DISTINCT h.hub, p.company FROM pairs p JOIN hubs h ON p.biz_no = h.biz_no),
reach(src, dst) AS (
  SELECT DISTINCT company, company FROM pairs
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
grp AS (SELECT src AS company, min(dst) AS group_name FROM reach GROUP BY src)
SELECT company, group_name, count(*) OVER (PARTITION BY group_name) AS group_size FROM grp
