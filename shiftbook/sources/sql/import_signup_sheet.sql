-- Typed rows of the sheet exports that can be loaded.
WITH raw AS (
  SELECT DISTINCT ON (sheet_row) * FROM signup_sheet_rows
), c AS (
  SELECT sheet_row, exported_at, vanid AS raw_vanid, date AS raw_date,
         nullif(trim(vanid), '') AS v, nullif(trim(event), '') AS event, nullif(trim(date), '') AS d,
         nullif(trim(time), '') AS t, nullif(trim(name), '') AS name, nullif(trim(phone), '') AS phone,
         nullif(trim(cell_phone), '') AS cell_phone, nullif(trim(status), '') AS status,
         nullif(trim(role), '') AS role, nullif(trim(recruited_by), '') AS recruited_by,
         nullif(trim(signup_date), '') AS sd
  FROM raw
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE)
              WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS pdate,
         CASE WHEN regexp_full_match(sd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sd, '%m/%d/%Y') AS DATE)
              WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sd, '%Y-%m-%d') AS DATE) END AS psd,
         CASE WHEN regexp_full_match(t, '[0-9]{1,2}:[0-5][0-9] [AaPp][Mm]')
                   AND CAST(split_part(t, ':', 1) AS INTEGER) BETWEEN 1 AND 12
              THEN lpad(CAST(CAST(split_part(t, ':', 1) AS INTEGER) % 12
                             + CASE WHEN upper(right(t, 2)) = 'PM' THEN 12 ELSE 0 END AS VARCHAR), 2, '0')
                   || ':' || substr(split_part(t, ':', 2), 1, 2)
              WHEN regexp_full_match(t, '[0-9]{1,2}:[0-5][0-9]') AND CAST(split_part(t, ':', 1) AS INTEGER) BETWEEN 0 AND 23
              THEN lpad(split_part(t, ':', 1), 2, '0') || ':' || split_part(t, ':', 2) END AS ptime
  FROM c
), checked AS (
  SELECT *,
         CASE WHEN v IS NULL OR NOT regexp_full_match(v, '[0-9]+(\.0)?') THEN 'bad_vanid'
              WHEN d IS NOT NULL AND pdate IS NULL THEN 'bad_date' END AS reason
  FROM parsed
), accepted AS (
  SELECT sheet_row, exported_at, CAST(regexp_replace(v, '\.0$', '') AS BIGINT) AS vanid, event, pdate AS date,
         ptime AS time, name, phone, cell_phone, status, role, recruited_by, psd AS signup_date
  FROM checked WHERE reason IS NULL
)
SELECT * FROM accepted
