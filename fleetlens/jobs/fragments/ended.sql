-- Retirement time of every retired vehicle, per registry row.
SELECT r.row_no, CASE WHEN r.in_use = 0 THEN
    CASE WHEN r.removed_at > r.last_ignition_at THEN r.removed_at
         WHEN d.contract_end < r.updated_at THEN d.contract_end
         WHEN r.last_ignition_at < d.contract_end THEN r.last_ignition_at
         ELSE r.updated_at END END AS ended_at
FROM fleet_registry r JOIN contract_dates d ON r.row_no = d.row_no
