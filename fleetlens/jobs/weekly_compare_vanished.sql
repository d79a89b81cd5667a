-- with: weekly_clean week_compare
SELECT * FROM week_compare
UNION ALL
SELECT p.company, p.rp_code, p.biz_no, 0, CAST(coalesce(p.units, 0) AS BIGINT), 0, CAST(coalesce(p.units, 0) AS BIGINT)
FROM (SELECT * FROM weekly_clean WHERE week_start = DATE '2024-07-22') p
WHERE NOT EXISTS (SELECT 1 FROM weekly_clean c WHERE c.week_start = DATE '2024-07-29' AND c.company IS NOT DISTINCT FROM p.company)
