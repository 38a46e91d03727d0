-- Cohort retention by month of first completion.
WITH m AS (
  SELECT DISTINCT vanid, CAST(date_trunc('month', date) AS DATE) AS month FROM event_participants WHERE vanid IS NOT NULL AND date IS NOT NULL AND status = 'Completed' AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'
), c AS (
  SELECT vanid, min(month) AS cohort_month FROM m GROUP BY vanid
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month
), grid AS (
  SELECT s.cohort_month, s.cohort_size, CAST(g.i AS INTEGER) AS months_since
  FROM sizes s, LATERAL (SELECT * FROM range(0, datediff('month', s.cohort_month, (SELECT max(month) FROM m)) + 1) t(i)) g
)
SELECT g.cohort_month, g.months_since, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST((SELECT count(*) FROM m JOIN c ON m.vanid = c.vanid
             WHERE c.cohort_month = g.cohort_month
               AND m.month = CAST(g.cohort_month + to_months(g.months_since) AS DATE)) AS BIGINT) AS retained
FROM grid g
