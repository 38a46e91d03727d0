-- People whose outcome days since their last completed day were all no-shows.
WITH d AS (
  SELECT vanid, date, bool_or(status = 'Completed') AS done
  FROM event_participants
  WHERE vanid IS NOT NULL AND date IS NOT NULL AND date <= DATE '2026-10-01' AND status IN ('Completed', 'No Show')
  GROUP BY vanid, date
), last_done AS (
  SELECT vanid, max(date) AS last FROM d WHERE done GROUP BY vanid
)
SELECT d.vanid, CAST(count(*) AS INTEGER) AS no_show_days, min(d.date) AS since
FROM d LEFT JOIN last_done l ON d.vanid = l.vanid
WHERE NOT d.done AND (l.last IS NULL OR d.date > l.last)
GROUP BY d.vanid HAVING count(*) >= 2
