-- Installed lifecycle rows.
SELECT * FROM lifecycle WHERE NOT not_installed
