-- Free bets issued, used, expired and pending, as shares of issued.
WITH n AS (
  SELECT count(*) AS issued, count(*) FILTER (WHERE freebetstatusid = 2) AS used,
         count(*) FILTER (WHERE freebetstatusid = 3) AS expired FROM freebets),
s AS (
  SELECT 'issued' AS stage, issued AS count, issued FROM n UNION ALL
  SELECT 'used', used, issued FROM n UNION ALL
  SELECT 'expired', expired, issued FROM n UNION ALL
  SELECT 'pending', issued - used - expired, issued FROM n)
SELECT stage, CAST(count AS BIGINT) AS count, CASE WHEN issued = 0 THEN 0.0 ELSE 100.0 * count / issued END AS pct
FROM s
