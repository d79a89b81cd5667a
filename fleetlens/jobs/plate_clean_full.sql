SELECT row_no, plate, CASE
  WHEN contains(plate, '(삭제)_고객사변경') THEN replace(plate, '(삭제)_고객사변경', '')
  WHEN contains(plate, '_고객사변경') THEN replace(plate, '_고객사변경', '')
  WHEN contains(plate, '(삭제)') THEN replace(plate, '(삭제)', '')
  WHEN contains(plate, '(삭제2)') THEN replace(plate, '(삭제2)', '')
  WHEN contains(plate, '(반납)') THEN replace(plate, '(반납)', '')
  WHEN contains(plate, '(교체)') THEN replace(plate, '(교체)', '')
  WHEN contains(plate, '(이관)') THEN replace(plate, '(이관)', '')
  WHEN contains(plate, '(회수예정)') THEN replace(plate, '(회수예정)', '')
  WHEN contains(plate, '(교)') THEN replace(plate, '(교)', '')
  WHEN contains(plate, '(구)') THEN replace(plate, '(구)', '')
  WHEN contains(plate, '(이동)') THEN replace(plate, '(이동)', '')
  WHEN contains(plate, '(만21세)') THEN replace(plate, '(만21세)', '')
  WHEN contains(plate, '(만26세)') THEN replace(plate, '(만26세)', '')
  WHEN contains(plate, '(탈거)') THEN replace(plate, '(탈거)', '')
  WHEN contains(plate, '(진행불가)') THEN replace(plate, '(진행불가)', '')
  WHEN contains(plate, '(임시)') THEN replace(plate, '(임시)', '')
  WHEN contains(plate, '(회수)') THEN replace(plate, '(회수)', '')
  WHEN contains(plate, '(기존)') THEN replace(plate, '(기존)', '')
  WHEN contains(plate, '(ㅅㅈ)') THEN replace(plate, '(ㅅㅈ)', '')
  WHEN contains(plate, '(테스트)') THEN replace(plate, '(테스트)', '')
  WHEN contains(plate, '(관제)') THEN replace(plate, '(관제)', '')
  WHEN contains(plate, '출장차량') THEN replace(plate, '출장차량', '')
  WHEN contains(plate, '출장전용') THEN replace(plate, '출장전용', '')
  WHEN contains(plate, '_') THEN replace(plate, '_', '')
  ELSE plate END AS plate_clean
FROM fleet_registry
