-- Per customer with an installed retired row: counts and last end month.
SELECT company, segment,
       count(CASE WHEN in_use = 0 THEN plate END) AS retired,
       count(CASE WHEN in_use = 1 THEN plate END) AS active,
       CASE WHEN count(CASE WHEN in_use = 0 THEN 1 END) = count(CASE WHEN in_use = 0 THEN end_month END)
            THEN max(CASE WHEN in_use = 0 THEN end_month END) END AS last_end_month
FROM installed
GROUP BY company, segment
HAVING count(CASE WHEN in_use = 0 THEN 1 END) > 0
