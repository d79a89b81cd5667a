-- with: weekly_clean
SELECT week_start, CAST(sum(units) AS BIGINT) AS units, CAST(sum(share_basic) AS BIGINT) AS share_basic,
       CAST(sum(share_premium) AS BIGINT) AS share_premium, CAST(sum(mgmt_basic) AS BIGINT) AS mgmt_basic,
       CAST(sum(mgmt_1y) AS BIGINT) AS mgmt_1y, CAST(sum(mgmt_3y) AS BIGINT) AS mgmt_3y,
       CAST(sum(tracking) AS BIGINT) AS tracking, CAST(sum(metered) AS BIGINT) AS metered,
       CAST(sum(other) AS BIGINT) AS other, CAST(sum(scheduler) AS BIGINT) AS scheduler,
       CAST(sum(fuel) AS BIGINT) AS fuel, CAST(sum(toll) AS BIGINT) AS toll
FROM weekly_clean GROUP BY week_start
