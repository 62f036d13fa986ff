-- Registration-day cohorts with players depositing within 7 and 30 days; rates null until the window is observed.
WITH r AS (
  SELECT userid, min(creationdate) AS c FROM players
  WHERE coalesce(testuser, 0) <> 1 AND creationdate IS NOT NULL GROUP BY userid), d AS (
  SELECT idutente AS userid, min(dataprimodeposito) AS fd FROM first_deposits
  WHERE idutente IS NOT NULL AND dataprimodeposito IS NOT NULL GROUP BY idutente),
l AS (
  SELECT CAST(c AS DATE) AS date,
         CASE WHEN date_diff('day', CAST(c AS DATE), CAST(fd AS DATE)) >= 0
              THEN date_diff('day', CAST(c AS DATE), CAST(fd AS DATE)) END AS lag
  FROM r LEFT JOIN d ON r.userid = d.userid),
m AS (SELECT CAST(max(fd) AS DATE) AS mx FROM d),
g AS (
  SELECT date, count(*) AS n, count(*) FILTER (WHERE lag BETWEEN 0 AND 7) AS n7,
         count(*) FILTER (WHERE lag BETWEEN 0 AND 30) AS n30
  FROM l GROUP BY date)
SELECT date, CAST(n AS BIGINT) AS registrations, CAST(n7 AS BIGINT) AS ftds_d7, CAST(n30 AS BIGINT) AS ftds_d30,
       CASE WHEN date + INTERVAL 7 DAY <= mx THEN 100.0 * n7 / n END AS rate_d7,
       CASE WHEN date + INTERVAL 30 DAY <= mx THEN 100.0 * n30 / n END AS rate_d30,
       mx AS max_observed_date
FROM g CROSS JOIN m
