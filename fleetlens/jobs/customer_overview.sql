-- with: contract_dates lifecycle installed status churned
SELECT l.company, l.segment, count(*) AS vehicles,
       count(CASE WHEN NOT l.not_installed AND l.in_use = 1 THEN l.plate END) AS active,
       count(CASE WHEN NOT l.not_installed AND l.in_use = 0 THEN l.plate END) AS retired,
       min(l.start_month) AS first_start_month,
       any_value(s.last_end_month) AS last_end_month,
       bool_or(c.company IS NOT NULL) AS churned
FROM lifecycle l LEFT JOIN status s ON l.company = s.company LEFT JOIN churned c ON l.company = c.company
GROUP BY l.company, l.segment
