-- Registrations per day and profile, the profile taken from each player's earliest row.
WITH e AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT userid, creationdate, userprofileid, userprofile,
           row_number() OVER (PARTITION BY userid ORDER BY creationdate ASC NULLS LAST, dateversion ASC NULLS LAST,
                              userprofileid DESC NULLS LAST, userprofile DESC NULLS LAST) AS rn
    FROM players WHERE coalesce(testuser, 0) <> 1 AND creationdate IS NOT NULL) WHERE rn = 1)
SELECT CAST(creationdate AS DATE) AS date, CAST(coalesce(userprofileid, 0) AS INTEGER) AS userprofileid,
       coalesce(nullif(regexp_replace(userprofile, '^\s+|\s+$', '', 'g'), ''), 'Unknown') AS userprofile, CAST(count(*) AS BIGINT) AS registrations
FROM e GROUP BY 1, 2, 3
