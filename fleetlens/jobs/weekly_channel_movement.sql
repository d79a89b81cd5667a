-- with: weekly_clean week_compare week_adjusted week_report_raw week_report
SELECT channel, false AS is_total, CAST(sum(curr_units) AS BIGINT) AS curr_units, CAST(sum(prev_units) AS BIGINT) AS prev_units,
       CAST(sum(installs) AS BIGINT) AS installs, CAST(sum(removals) AS BIGINT) AS removals
FROM week_report GROUP BY channel
UNION ALL
SELECT NULL, true, CAST(sum(curr_units) AS BIGINT), CAST(sum(prev_units) AS BIGINT), CAST(sum(installs) AS BIGINT), CAST(sum(removals) AS BIGINT)
FROM week_report
