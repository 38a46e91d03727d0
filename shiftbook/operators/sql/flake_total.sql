-- Lifetime declines and eligible no-shows per person, counting rows with a name.
SELECT vanid, CAST(count(name) AS BIGINT) AS cnt_flake
FROM event_participants
WHERE vanid IS NOT NULL
  AND (status = 'Declined'
       OR (status = 'No Show'
           AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'))
GROUP BY vanid
