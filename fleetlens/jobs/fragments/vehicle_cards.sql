-- Latest vehicles with cleaned plate (short list) and cards.
SELECT v.*, c.fuel_card, c.toll_card
FROM (SELECT *, CASE
  WHEN contains(plate, '(삭제)_고객사변경') THEN replace(plate, '(삭제)_고객사변경', '')
  WHEN contains(plate, '_고객사변경') THEN replace(plate, '_고객사변경', '')
  WHEN contains(plate, '(삭제)') THEN replace(plate, '(삭제)', '')
  WHEN contains(plate, '(반납)') THEN replace(plate, '(반납)', '')
  WHEN contains(plate, '(교체)') THEN replace(plate, '(교체)', '')
  WHEN contains(plate, '(진행불가)') THEN replace(plate, '(진행불가)', '')
  WHEN contains(plate, '(임시)') THEN replace(plate, '(임시)', '')
  WHEN contains(plate, '(회수)') THEN replace(plate, '(회수)', '')
  WHEN contains(plate, '(기존)') THEN replace(plate, '(기존)', '')
  WHEN contains(plate, '(ㅅㅈ)') THEN replace(plate, '(ㅅㅈ)', '')
  WHEN contains(plate, '_') THEN replace(plate, '_', '')
  ELSE plate END AS plate_clean FROM latest) v
LEFT JOIN cards c ON v.plate_clean IS NOT DISTINCT FROM c.plate
