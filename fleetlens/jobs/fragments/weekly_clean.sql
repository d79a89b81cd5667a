-- Weekly export lines without each file's first and last line.
SELECT w.row_no, w.source_file, w.week_start, w.exported_at, w.company, w.rp_code, w.biz_no, w.units,
       w.share_basic, w.share_premium, w.mgmt_basic, w.mgmt_1y, w.mgmt_3y, w.tracking, w.metered, w.other,
       w.scheduler, w.fuel, w.toll
FROM weekly_units w
JOIN (SELECT source_file, min(row_no) AS lo, max(row_no) AS hi FROM weekly_units GROUP BY source_file) b
  ON w.source_file = b.source_file
WHERE w.row_no <> b.lo AND w.row_no <> b.hi
