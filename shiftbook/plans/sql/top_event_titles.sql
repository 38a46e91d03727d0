-- The 20 most used titles after trimming and lower-casing.
SELECT CAST(row_number() OVER (ORDER BY rows DESC, title) AS INTEGER) AS title_rank, title, rows
FROM (SELECT lower(trim(event)) AS title, CAST(count(*) AS BIGINT) AS rows FROM event_participants
      WHERE event IS NOT NULL GROUP BY 1) t
ORDER BY rows DESC, title LIMIT 20
