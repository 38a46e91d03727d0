-- Last attended event per person: greatest (date, time), NULLs highest, ties by greatest title.
SELECT vanid, date AS last_date, event AS last_event
FROM (
  SELECT vanid, date, event,
         row_number() OVER (PARTITION BY vanid
                            ORDER BY date DESC NULLS FIRST, time DESC NULLS FIRST, event DESC) AS rn
  FROM event_participants
  WHERE status = 'Completed' AND event NOT LIKE '%Cancelled%'
) t
WHERE rn = 1
