-- with: latest cards vehicle_cards valid review flagged clean cohort intake_raw
SELECT (SELECT count(*) FROM fleet_registry) AS registry_rows,
       (SELECT count(*) FROM (SELECT row_no FROM fleet_registry QUALIFY row_no < max(row_no) OVER (PARTITION BY car_id))) AS duplicate_ids,
       (SELECT count(*) FROM valid) AS valid,
       (SELECT count(*) FROM review) AS to_review,
       (SELECT count(*) FROM flagged WHERE conflict) AS plate_conflicts,
       (SELECT count(*) FROM clean) AS clean,
       (SELECT count(*) FROM cohort) AS intake,
       (SELECT count(*) FROM intake_raw WHERE channel IS NULL) AS missing_channel
