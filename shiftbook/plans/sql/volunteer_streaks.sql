-- Runs of consecutive active weeks per person.
WITH w AS (
  SELECT DISTINCT vanid, CAST(date_trunc('week', date) AS DATE) AS week FROM event_participants WHERE vanid IS NOT NULL AND date IS NOT NULL AND status = 'Completed' AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'
), g AS (
  SELECT vanid, week, week - 7 * CAST(row_number() OVER (PARTITION BY vanid ORDER BY week) AS INTEGER) AS grp FROM w
)
SELECT vanid, min(week) AS start_week, max(week) AS end_week, CAST(count(*) AS INTEGER) AS weeks
FROM g GROUP BY vanid, grp
