-- First-time depositors per calendar day of their earliest first deposit.
WITH d AS (
  SELECT idutente AS userid, min(dataprimodeposito) AS fd FROM first_deposits
  WHERE idutente IS NOT NULL AND dataprimodeposito IS NOT NULL GROUP BY idutente)
SELECT CAST(fd AS DATE) AS date, CAST(count(*) AS BIGINT) AS ftds FROM d GROUP BY 1
