-- Lifetime eligible completions per person, counting rows with a name.
SELECT vanid, CAST(count(name) AS BIGINT) AS cnt_comp_tot
FROM event_participants
WHERE vanid IS NOT NULL AND status = 'Completed'
  AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'
GROUP BY vanid
