-- Contract dates parsed from the mixed-format raw texts, per registry row.
SELECT row_no, contract_start_raw,
  CASE
    WHEN regexp_matches(trim(contract_start_raw), '^\d{8}$') THEN try_cast(substr(trim(contract_start_raw), 1, 4) || '-' || substr(trim(contract_start_raw), 5, 2) || '-' || substr(trim(contract_start_raw), 7, 2) AS TIMESTAMP)
    WHEN regexp_matches(trim(contract_start_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$') THEN try_cast(
      regexp_extract(trim(contract_start_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$', 1) || '-' || lpad(regexp_extract(trim(contract_start_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(contract_start_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$', 3), 2, '0') || ' '
      || lpad(coalesce(nullif(regexp_extract(trim(contract_start_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(trim(contract_start_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$', 5), ''), '0'), 2, '0') || ':'
      || CASE WHEN regexp_extract(trim(contract_start_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$', 6) = '' THEN '00' WHEN length(split_part(regexp_extract(trim(contract_start_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$', 6), '.', 1)) = 1 THEN '0' || regexp_extract(trim(contract_start_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$', 6) ELSE regexp_extract(trim(contract_start_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$', 6) END
      AS TIMESTAMP)
    WHEN regexp_matches(trim(contract_start_raw), '^(\d{1,2})/(\d{1,2})/(\d{4})$') THEN try_cast(
      regexp_extract(trim(contract_start_raw), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3) || '-'
      || lpad(regexp_extract(trim(contract_start_raw), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') || '-'
      || lpad(regexp_extract(trim(contract_start_raw), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0') AS TIMESTAMP)
  END AS contract_start,
  contract_end_raw,
  CASE
    WHEN regexp_matches(trim(contract_end_raw), '^\d{8}$') THEN try_cast(substr(trim(contract_end_raw), 1, 4) || '-' || substr(trim(contract_end_raw), 5, 2) || '-' || substr(trim(contract_end_raw), 7, 2) AS TIMESTAMP)
    WHEN regexp_matches(trim(contract_end_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$') THEN try_cast(
      regexp_extract(trim(contract_end_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$', 1) || '-' || lpad(regexp_extract(trim(contract_end_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(contract_end_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$', 3), 2, '0') || ' '
      || lpad(coalesce(nullif(regexp_extract(trim(contract_end_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(trim(contract_end_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$', 5), ''), '0'), 2, '0') || ':'
      || CASE WHEN regexp_extract(trim(contract_end_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$', 6) = '' THEN '00' WHEN length(split_part(regexp_extract(trim(contract_end_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$', 6), '.', 1)) = 1 THEN '0' || regexp_extract(trim(contract_end_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$', 6) ELSE regexp_extract(trim(contract_end_raw), '^(\d{4})[-./](\d{1,2})[-./](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$', 6) END
      AS TIMESTAMP)
    WHEN regexp_matches(trim(contract_end_raw), '^(\d{1,2})/(\d{1,2})/(\d{4})$') THEN try_cast(
      regexp_extract(trim(contract_end_raw), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3) || '-'
      || lpad(regexp_extract(trim(contract_end_raw), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') || '-'
      || lpad(regexp_extract(trim(contract_end_raw), '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0') AS TIMESTAMP)
  END AS contract_end
FROM fleet_registry
