-- Calendar days from each non-test player's first registration to their first deposit.
WITH r AS (
  SELECT userid, min(creationdate) AS c FROM players
  WHERE coalesce(testuser, 0) <> 1 AND creationdate IS NOT NULL GROUP BY userid), d AS (
  SELECT idutente AS userid, min(dataprimodeposito) AS fd FROM first_deposits
  WHERE idutente IS NOT NULL AND dataprimodeposito IS NOT NULL GROUP BY idutente)
SELECT r.userid, CAST(c AS DATE) AS date,
       CAST(CASE WHEN date_diff('day', CAST(c AS DATE), CAST(fd AS DATE)) >= 0
                 THEN date_diff('day', CAST(c AS DATE), CAST(fd AS DATE)) END AS INTEGER) AS lag_days
FROM r LEFT JOIN d ON r.userid = d.userid
