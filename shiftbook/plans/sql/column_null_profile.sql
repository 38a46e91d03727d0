-- Rows, NULLs, blanks and distinct values per table column.
SELECT 'event_participants' AS table_name, 'vanid' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("vanid") AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(DISTINCT "vanid") AS BIGINT) AS distinct_values FROM event_participants
UNION ALL
SELECT 'event_participants' AS table_name, 'event' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("event") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("event") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "event") AS BIGINT) AS distinct_values FROM event_participants
UNION ALL
SELECT 'event_participants' AS table_name, 'date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("date") AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(DISTINCT "date") AS BIGINT) AS distinct_values FROM event_participants
UNION ALL
SELECT 'event_participants' AS table_name, 'time' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("time") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("time") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "time") AS BIGINT) AS distinct_values FROM event_participants
UNION ALL
SELECT 'event_participants' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("name") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("name") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "name") AS BIGINT) AS distinct_values FROM event_participants
UNION ALL
SELECT 'event_participants' AS table_name, 'phone' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("phone") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("phone") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "phone") AS BIGINT) AS distinct_values FROM event_participants
UNION ALL
SELECT 'event_participants' AS table_name, 'cell_phone' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("cell_phone") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("cell_phone") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "cell_phone") AS BIGINT) AS distinct_values FROM event_participants
UNION ALL
SELECT 'event_participants' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("status") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("status") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "status") AS BIGINT) AS distinct_values FROM event_participants
UNION ALL
SELECT 'event_participants' AS table_name, 'role' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("role") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("role") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "role") AS BIGINT) AS distinct_values FROM event_participants
UNION ALL
SELECT 'event_participants' AS table_name, 'recruited_by' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("recruited_by") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("recruited_by") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "recruited_by") AS BIGINT) AS distinct_values FROM event_participants
UNION ALL
SELECT 'event_participants' AS table_name, 'signup_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("signup_date") AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(DISTINCT "signup_date") AS BIGINT) AS distinct_values FROM event_participants
UNION ALL
SELECT 'region_assignment' AS table_name, 'vanid' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("vanid") AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(DISTINCT "vanid") AS BIGINT) AS distinct_values FROM region_assignment
UNION ALL
SELECT 'region_assignment' AS table_name, 'organizer' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("organizer") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("organizer") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "organizer") AS BIGINT) AS distinct_values FROM region_assignment
UNION ALL
SELECT 'region_assignment' AS table_name, 'region' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("region") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("region") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "region") AS BIGINT) AS distinct_values FROM region_assignment
UNION ALL
SELECT 'organizer_overrides' AS table_name, 'organizer' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("organizer") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("organizer") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "organizer") AS BIGINT) AS distinct_values FROM organizer_overrides
UNION ALL
SELECT 'organizer_overrides' AS table_name, 'last_recruit' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("last_recruit") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("last_recruit") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "last_recruit") AS BIGINT) AS distinct_values FROM organizer_overrides
UNION ALL
SELECT 'signup_sheet_rows' AS table_name, 'exported_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("exported_at") AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(DISTINCT "exported_at") AS BIGINT) AS distinct_values FROM signup_sheet_rows
UNION ALL
SELECT 'signup_sheet_rows' AS table_name, 'sheet_row' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("sheet_row") AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(DISTINCT "sheet_row") AS BIGINT) AS distinct_values FROM signup_sheet_rows
UNION ALL
SELECT 'signup_sheet_rows' AS table_name, 'vanid' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("vanid") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("vanid") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "vanid") AS BIGINT) AS distinct_values FROM signup_sheet_rows
UNION ALL
SELECT 'signup_sheet_rows' AS table_name, 'event' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("event") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("event") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "event") AS BIGINT) AS distinct_values FROM signup_sheet_rows
UNION ALL
SELECT 'signup_sheet_rows' AS table_name, 'date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("date") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("date") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "date") AS BIGINT) AS distinct_values FROM signup_sheet_rows
UNION ALL
SELECT 'signup_sheet_rows' AS table_name, 'time' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("time") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("time") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "time") AS BIGINT) AS distinct_values FROM signup_sheet_rows
UNION ALL
SELECT 'signup_sheet_rows' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("name") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("name") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "name") AS BIGINT) AS distinct_values FROM signup_sheet_rows
UNION ALL
SELECT 'signup_sheet_rows' AS table_name, 'phone' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("phone") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("phone") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "phone") AS BIGINT) AS distinct_values FROM signup_sheet_rows
UNION ALL
SELECT 'signup_sheet_rows' AS table_name, 'cell_phone' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("cell_phone") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("cell_phone") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "cell_phone") AS BIGINT) AS distinct_values FROM signup_sheet_rows
UNION ALL
SELECT 'signup_sheet_rows' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("status") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("status") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "status") AS BIGINT) AS distinct_values FROM signup_sheet_rows
UNION ALL
SELECT 'signup_sheet_rows' AS table_name, 'role' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("role") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("role") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "role") AS BIGINT) AS distinct_values FROM signup_sheet_rows
UNION ALL
SELECT 'signup_sheet_rows' AS table_name, 'recruited_by' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("recruited_by") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("recruited_by") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "recruited_by") AS BIGINT) AS distinct_values FROM signup_sheet_rows
UNION ALL
SELECT 'signup_sheet_rows' AS table_name, 'signup_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count("signup_date") AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE trim("signup_date") = '') AS BIGINT) AS blanks, CAST(count(DISTINCT "signup_date") AS BIGINT) AS distinct_values FROM signup_sheet_rows
