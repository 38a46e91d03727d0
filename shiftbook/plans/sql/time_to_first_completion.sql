-- Days from first sign-up entry to first eligible completion.
SELECT vanid, min(signup_date) AS first_signup,
       min(date) FILTER (WHERE date IS NOT NULL AND status = 'Completed' AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker') AS first_completion,
       CAST(min(date) FILTER (WHERE date IS NOT NULL AND status = 'Completed' AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker') - min(signup_date) AS INTEGER) AS days
FROM event_participants WHERE vanid IS NOT NULL GROUP BY vanid
HAVING min(date) FILTER (WHERE date IS NOT NULL AND status = 'Completed' AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker') IS NOT NULL
