-- Week comparison plus hand-entered units.
SELECT company, rp_code, biz_no, curr_units, prev_units, installs, removals FROM week_compare
UNION ALL
SELECT company, 'RP', '111-11-11111', units, units, 0, 0 FROM manual_units
