-- Eligible completions in the 14 days ending 2026-10-01.
SELECT vanid, event, date, status
FROM event_participants
WHERE status = 'Completed'
  AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'
  AND date BETWEEN DATE '2026-09-18' AND DATE '2026-10-01'
