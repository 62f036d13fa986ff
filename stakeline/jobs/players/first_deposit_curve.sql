-- Product-limit share of each monthly registration cohort that has deposited n days after registering.
WITH r AS (
  SELECT userid, CAST(min(creationdate) AS DATE) AS born FROM players
  WHERE coalesce(testuser, 0) <> 1 AND creationdate IS NOT NULL GROUP BY userid),
d AS (SELECT idutente AS userid, CAST(min(dataprimodeposito) AS DATE) AS paid FROM first_deposits WHERE idutente IS NOT NULL GROUP BY idutente),
u AS (
  SELECT date_trunc('month', born) AS cohort, (SELECT max(paid) FROM d) - born AS seen, CASE WHEN paid >= born THEN paid - born END AS lag
  FROM r LEFT JOIN d USING (userid)),
steps AS (SELECT DISTINCT cohort, lag AS n FROM u WHERE seen >= 0 AND lag IS NOT NULL),
risk AS (
  SELECT s.cohort, n, count(*) FILTER (WHERE lag = n) AS deposits, count(*) AS at_risk
  FROM steps s JOIN u ON u.cohort = s.cohort AND seen >= n AND (lag IS NULL OR lag >= n) GROUP BY 1, 2)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(n AS INTEGER) AS day, CAST(at_risk AS BIGINT) AS at_risk, CAST(deposits AS BIGINT) AS deposits,
       100 * (1 - product(1 - deposits / at_risk) OVER (PARTITION BY cohort ORDER BY n)) AS converted_pct
FROM risk
