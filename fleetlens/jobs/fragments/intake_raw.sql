-- Intake vehicles with every sales channel row of an equal business number.
SELECT v.*, ch.channel, ch.owner, ch.lead_source
FROM cohort v LEFT JOIN sales_channels ch ON v.biz_no IS NOT DISTINCT FROM ch.biz_no
