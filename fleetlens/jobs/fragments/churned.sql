-- External customers with no active installed vehicle carrying a plate.
SELECT company, retired AS vehicles, segment, last_end_month AS end_month
FROM status WHERE segment = 'external' AND active = 0
