-- with: weekly_clean week_history
SELECT h.week_start, coalesce(ch.channel, '일반') AS channel,
       CAST(sum(h.curr_units) AS BIGINT) AS curr_units, CAST(sum(h.prev_units) AS BIGINT) AS prev_units,
       CAST(sum(h.installs) AS BIGINT) AS installs, CAST(sum(h.removals) AS BIGINT) AS removals
FROM week_history h LEFT JOIN sales_channels ch ON coalesce(h.company, '-') = ch.company
GROUP BY 1, 2
