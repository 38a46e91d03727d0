-- Recruiter spellings equal to an organizer after trim and lower-case.
WITH canon AS (SELECT DISTINCT organizer AS canonical FROM region_assignment WHERE organizer IS NOT NULL),
rec AS (SELECT recruited_by AS variant, count(*) AS rows FROM event_participants WHERE recruited_by IS NOT NULL GROUP BY 1)
SELECT r.variant, c.canonical, CAST(r.rows AS BIGINT) AS rows
FROM rec r JOIN canon c ON lower(trim(r.variant)) = lower(trim(c.canonical))
WHERE r.variant NOT IN (SELECT canonical FROM canon)
