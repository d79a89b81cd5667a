-- Weekly report rows with raw channel fields (before defaults).
SELECT a.company, a.rp_code, a.biz_no, a.curr_units, a.prev_units, a.installs, a.removals,
       ch.seq_no, ch.channel, ch.owner, ch.lead_source, ch.company IS NOT NULL AS matched
FROM (SELECT coalesce(company, '-') AS company, coalesce(rp_code, '-') AS rp_code, coalesce(biz_no, '-') AS biz_no,
             curr_units, prev_units, installs, removals FROM week_adjusted) a
LEFT JOIN sales_channels ch ON a.company = ch.company
