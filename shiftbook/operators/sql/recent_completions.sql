-- Completions in the 14 and 30 days ending 2026-10-01, per person with one in 30.
SELECT vanid,
       CAST(count(*) FILTER (WHERE date >= DATE '2026-09-18') AS BIGINT) AS comp_14,
       CAST(count(*) AS BIGINT) AS comp_30
FROM event_participants
WHERE vanid IS NOT NULL AND status = 'Completed'
  AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'
  AND date BETWEEN DATE '2026-09-02' AND DATE '2026-10-01'
GROUP BY vanid
