-- Vehicle history: one row per registry row.
SELECT row_no, company, biz_no,
  CASE
  WHEN contains(company, '스마트케어') OR contains(company, '다이렉트') OR contains(company, '준장기') OR contains(company, '제주지점') OR contains(company, '직영') THEN 'internal'
  WHEN contains(company, 'PoC') OR contains(company, '내부') OR contains(company, '운영센터') OR contains(company, '계원') OR contains(company, '반납') OR contains(company, '애플심사') OR company = '-' THEN 'temporary'
  ELSE 'external' END AS segment,
  car_id,
  CASE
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
  ELSE plate END AS plate_clean,
  in_use, coalesce(device_id, '0') AS device_id, not_installed,
  CASE WHEN not_installed THEN NULL
       WHEN created_at > installed_at AND installed_at > TIMESTAMP '2016-12-31 00:00:00' THEN strftime(installed_at, '%Y%m')
       ELSE strftime(created_at, '%Y%m') END AS start_month,
  strftime(CASE WHEN in_use = 0 THEN
      CASE WHEN removed_at > last_ignition_at THEN removed_at
           WHEN contract_end < updated_at THEN contract_end
           WHEN last_ignition_at < contract_end THEN last_ignition_at
           ELSE updated_at END END, '%Y%m') AS end_month,
  created_at, updated_at, installed_at, activated_at, removed_at, last_ignition_at,
  contract_start, contract_end, plate, DATE '2024-08-01' AS as_of
FROM (
  SELECT r.* EXCLUDE (company, contract_start_raw, contract_end_raw),
    CASE WHEN r.company IS NULL OR r.company = '-' THEN 'Unassigned PoC' ELSE r.company END AS company,
    coalesce(coalesce(r.device_id, '0') = '0' AND coalesce(r.service_type, 0) <> 8
             AND r.created_at > TIMESTAMP '2023-12-31 00:00:00', false) AS not_installed,
    d.contract_start, d.contract_end
  FROM fleet_registry r JOIN contract_dates d ON r.row_no = d.row_no
) x
