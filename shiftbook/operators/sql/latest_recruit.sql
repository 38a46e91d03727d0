-- Recruiter on each person's latest recruited shift, any role.
SELECT vanid, recruited_by AS last_recruit
FROM (
  SELECT vanid, recruited_by,
         row_number() OVER (PARTITION BY vanid
                            ORDER BY date DESC NULLS FIRST, time DESC NULLS FIRST, recruited_by DESC) AS rn
  FROM event_participants
  WHERE recruited_by IS NOT NULL
) t
WHERE rn = 1
