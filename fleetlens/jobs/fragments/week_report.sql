-- Weekly report with defaults.
SELECT company, rp_code, biz_no, curr_units, prev_units, installs, removals,
       CAST(coalesce(seq_no, 0) AS BIGINT) AS seq_no, coalesce(channel, '일반') AS channel,
       coalesce(owner, '-') AS owner, coalesce(lead_source, '-') AS lead_source
FROM week_report_raw
