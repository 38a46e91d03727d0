-- Eligible completions per person and day.
SELECT vanid, date, CAST(count(*) AS BIGINT) AS completions
FROM event_participants
WHERE vanid IS NOT NULL AND date IS NOT NULL AND status = 'Completed'
  AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'
GROUP BY vanid, date
