-- with: contract_dates lifecycle installed flows ledgers_all_months
SELECT a.month, a.installs AS installs_all, CAST(coalesce(sum(p.installs), 0) AS BIGINT) AS installs_parts,
       a.removals AS removals_all, CAST(coalesce(sum(p.removals), 0) AS BIGINT) AS removals_parts,
       a.installs = coalesce(sum(p.installs), 0) AND a.removals = coalesce(sum(p.removals), 0) AS consistent
FROM (SELECT * FROM ledgers_all_months WHERE segment = 'all' AND NOT is_total) a
LEFT JOIN (SELECT * FROM ledgers_all_months WHERE segment <> 'all' AND NOT is_total) p ON a.month = p.month
GROUP BY a.month, a.installs, a.removals
