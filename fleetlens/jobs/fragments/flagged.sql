-- Valid vehicles with the plate conflict flag.
SELECT *, count(*) OVER (PARTITION BY plate_clean) > 1 AND NOT coalesce(plate = plate_clean, false) AS conflict
FROM valid
