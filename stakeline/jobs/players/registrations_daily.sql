-- Non-test players per calendar day of their earliest creation time.
WITH r AS (
  SELECT userid, min(creationdate) AS c FROM players
  WHERE coalesce(testuser, 0) <> 1 AND creationdate IS NOT NULL GROUP BY userid)
SELECT CAST(c AS DATE) AS date, CAST(count(*) AS BIGINT) AS registrations FROM r GROUP BY 1
