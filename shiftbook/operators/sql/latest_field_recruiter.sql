-- Recruiter on each person's latest recruited shift outside text banking.
SELECT vanid, recruited_by AS last_recruit
FROM (
  SELECT vanid, recruited_by,
         row_number() OVER (PARTITION BY vanid
                            ORDER BY date DESC NULLS FIRST, time DESC NULLS FIRST, recruited_by DESC) AS rn
  FROM event_participants
  WHERE vanid IS NOT NULL AND recruited_by IS NOT NULL AND role <> 'Textbanker'
) t
WHERE rn = 1
