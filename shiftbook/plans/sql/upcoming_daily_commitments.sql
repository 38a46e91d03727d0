-- Standing sign-ups and volunteers for each of the next 14 days.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-10-02', DATE '2026-10-16', INTERVAL 1 DAY) r(d)
), s AS (
  SELECT vanid, date FROM event_participants WHERE status IN ('Scheduled', 'Confirmed', 'Conf Twice', 'Sched-Web')
)
SELECT day, CAST((SELECT count(*) FROM s WHERE s.date = days.day) AS BIGINT) AS signups,
       CAST((SELECT count(DISTINCT vanid) FROM s WHERE s.date = days.day) AS BIGINT) AS volunteers
FROM days
