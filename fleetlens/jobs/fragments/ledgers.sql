-- Ledgers of all four segments (install months only).
SELECT segment, month, CAST(installs AS BIGINT) AS installs, CAST(removals AS BIGINT) AS removals,
       CAST(installs - removals AS BIGINT) AS net,
       CAST(sum(installs - removals) OVER (PARTITION BY segment ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative,
       false AS is_total
FROM flows WHERE install_rows > 0
UNION ALL
SELECT segment, NULL, CAST(sum(installs) AS BIGINT), CAST(sum(removals) AS BIGINT), CAST(sum(installs) - sum(removals) AS BIGINT), NULL, true
FROM flows GROUP BY segment
