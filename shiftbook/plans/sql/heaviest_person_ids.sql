-- The ten ids with the most sign-up rows.
SELECT CAST(row_number() OVER (ORDER BY rows DESC, vanid) AS INTEGER) AS id_rank, vanid, rows, distinct_names
FROM (SELECT vanid, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT name) AS BIGINT) AS distinct_names
      FROM event_participants WHERE vanid IS NOT NULL GROUP BY vanid) t
ORDER BY rows DESC, vanid LIMIT 10
