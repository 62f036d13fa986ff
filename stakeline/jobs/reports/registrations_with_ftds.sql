-- Every day of March 2024 with registrations and first depositors.
WITH reg_first AS (
  SELECT userid, min(creationdate) AS c FROM players
  WHERE coalesce(testuser, 0) <> 1 AND creationdate IS NOT NULL GROUP BY userid),
rd AS (SELECT CAST(c AS DATE) AS date, CAST(count(*) AS BIGINT) AS registrations FROM reg_first GROUP BY 1), ftd_first AS (
  SELECT idutente AS userid, min(dataprimodeposito) AS fd FROM first_deposits
  WHERE idutente IS NOT NULL AND dataprimodeposito IS NOT NULL GROUP BY idutente),
fdd AS (SELECT CAST(fd AS DATE) AS date, CAST(count(*) AS BIGINT) AS ftds FROM ftd_first GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS date)
SELECT cal.date, CAST(coalesce(registrations, 0) AS BIGINT) AS registrations, CAST(coalesce(ftds, 0) AS BIGINT) AS ftds
FROM cal LEFT JOIN rd ON cal.date = rd.date LEFT JOIN fdd ON cal.date = fdd.date
