-- Trailing 7- and 30-day FTD conversion per day of Feb-Mar 2024; registrations warm up before the start.
WITH reg_first AS (
  SELECT userid, min(creationdate) AS c FROM players
  WHERE coalesce(testuser, 0) <> 1 AND creationdate IS NOT NULL GROUP BY userid),
rd AS (SELECT CAST(c AS DATE) AS date, CAST(count(*) AS BIGINT) AS registrations FROM reg_first GROUP BY 1), ftd_first AS (
  SELECT idutente AS userid, min(dataprimodeposito) AS fd FROM first_deposits
  WHERE idutente IS NOT NULL AND dataprimodeposito IS NOT NULL GROUP BY idutente),
fdd AS (SELECT CAST(fd AS DATE) AS date, CAST(count(*) AS BIGINT) AS ftds FROM ftd_first GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(DATE '2024-01-03', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS date),
d AS (
  SELECT cal.date, coalesce(registrations, 0) AS reg,
         CASE WHEN cal.date >= DATE '2024-02-01' THEN coalesce(ftds, 0) ELSE 0 END AS ftd
  FROM cal LEFT JOIN rd ON cal.date = rd.date LEFT JOIN fdd ON cal.date = fdd.date),
w AS (
  SELECT date,
         sum(reg) OVER (ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS r7,
         sum(ftd) OVER (ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS f7,
         sum(reg) OVER (ORDER BY date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS r30,
         sum(ftd) OVER (ORDER BY date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS f30
  FROM d)
SELECT date,
       CASE WHEN r7 > 0 THEN least(100.0, 100.0 * f7 / r7) END AS rate7d,
       CASE WHEN r30 > 0 THEN least(100.0, 100.0 * f30 / r30) END AS rate30d
FROM w WHERE date BETWEEN DATE '2024-02-01' AND DATE '2024-03-31'
