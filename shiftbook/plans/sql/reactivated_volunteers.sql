-- Latest return after a 60-day lapse within the last 30 days.
WITH d AS (
  SELECT DISTINCT vanid, date FROM event_participants WHERE vanid IS NOT NULL AND date IS NOT NULL AND status = 'Completed' AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker' AND date <= DATE '2026-10-01'
), g AS (
  SELECT vanid, date, lag(date) OVER (PARTITION BY vanid ORDER BY date) AS prev FROM d
), r AS (
  SELECT vanid, date, prev, row_number() OVER (PARTITION BY vanid ORDER BY date DESC) AS rn
  FROM g WHERE date BETWEEN DATE '2026-09-02' AND DATE '2026-10-01' AND date - prev >= 60
)
SELECT vanid, date AS returned_on, prev AS previous_completion, CAST(date - prev AS INTEGER) AS gap_days
FROM r WHERE rn = 1
