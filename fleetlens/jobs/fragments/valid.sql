-- Active vehicles with a device, API link or qualifying card.
SELECT * FROM vehicle_cards
WHERE in_use = 1 AND (coalesce(device_id, '0') <> '0' OR service_type = 8
                      OR fuel_card = '법인(주유교통' OR toll_card = 'R하이패스(일반)')
