-- Token and link per signed-up person id.
SELECT DISTINCT vanid,
       CASE WHEN vanid >= 0 THEN reverse(hex(vanid)) || chr(65 + CAST(vanid % 17 AS INTEGER)) END AS token,
       CASE WHEN vanid >= 0 THEN 'https://contacts.example.org/record?id=EID' || reverse(hex(vanid)) || chr(65 + CAST(vanid % 17 AS INTEGER)) END AS myc_url
FROM event_participants WHERE vanid IS NOT NULL
