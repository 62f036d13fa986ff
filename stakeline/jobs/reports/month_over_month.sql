-- Month-over-month change of registrations and FTDs from 2024-01-01 to 2024-04-15 (partial last month has no change).
WITH reg_first AS (
  SELECT userid, min(creationdate) AS c FROM players
  WHERE coalesce(testuser, 0) <> 1 AND creationdate IS NOT NULL GROUP BY userid),
rd AS (SELECT CAST(c AS DATE) AS date, CAST(count(*) AS BIGINT) AS registrations FROM reg_first GROUP BY 1), ftd_first AS (
  SELECT idutente AS userid, min(dataprimodeposito) AS fd FROM first_deposits
  WHERE idutente IS NOT NULL AND dataprimodeposito IS NOT NULL GROUP BY idutente),
fdd AS (SELECT CAST(fd AS DATE) AS date, CAST(count(*) AS BIGINT) AS ftds FROM ftd_first GROUP BY 1),
months AS (SELECT DISTINCT CAST(date_trunc('month', d) AS DATE) AS month
           FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-04-15', INTERVAL 1 DAY)) AS d)),
r AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(registrations) AS n FROM rd
      WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-04-15' GROUP BY 1),
f AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(ftds) AS n FROM fdd
      WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-04-15' GROUP BY 1),
m AS (
  SELECT months.month, coalesce(r.n, 0) AS reg, coalesce(f.n, 0) AS ftd,
         row_number() OVER (ORDER BY months.month) AS i, count(*) OVER () AS k
  FROM months LEFT JOIN r ON months.month = r.month LEFT JOIN f ON months.month = f.month),
w AS (SELECT *, lag(reg) OVER (ORDER BY month) AS preg, lag(ftd) OVER (ORDER BY month) AS pftd FROM m)
SELECT month,
       CASE WHEN i = k OR preg <= 0 THEN NULL ELSE 100.0 * (reg - preg) / preg END AS registrations_pct,
       CASE WHEN i = k OR pftd <= 0 THEN NULL ELSE 100.0 * (ftd - pftd) / pftd END AS ftds_pct
FROM w WHERE i > 1
