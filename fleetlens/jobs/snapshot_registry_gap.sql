-- with: weekly_clean contract_dates lifecycle installed
WITH wk AS (SELECT company, CAST(coalesce(sum(units), 0) AS BIGINT) AS weekly_units FROM weekly_clean
            WHERE week_start = DATE '2024-07-29' AND company IS NOT NULL GROUP BY company),
ra AS (SELECT company, count(*) AS registry_active FROM installed WHERE in_use = 1 AND plate IS NOT NULL GROUP BY company)
SELECT coalesce(wk.company, ra.company) AS company, coalesce(wk.weekly_units, 0) AS weekly_units,
       coalesce(ra.registry_active, 0) AS registry_active,
       coalesce(wk.weekly_units, 0) - coalesce(ra.registry_active, 0) AS gap
FROM wk FULL OUTER JOIN ra ON wk.company = ra.company
