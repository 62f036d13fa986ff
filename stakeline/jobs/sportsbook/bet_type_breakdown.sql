-- Slips, share, stake, settled revenue and margin per bet type in March 2024, top 10 by slips.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY betslipid
      ORDER BY __cursor__ DESC NULLS LAST, dateversion DESC NULLS LAST, detaildateversion DESC NULLS LAST,
               paymentdate DESC NULLS LAST, placementdate DESC NULLS LAST, betslipstatus DESC NULLS LAST,
               outcometype DESC NULLS LAST, stake DESC NULLS LAST, winnings DESC NULLS LAST,
               userid DESC NULLS LAST, betsliptype DESC NULLS LAST, bookmakerid DESC NULLS LAST,
               userwinnings DESC NULLS LAST, credittype DESC NULLS LAST) AS rn
    FROM betslips) WHERE rn = 1),
g AS (
  SELECT betsliptype AS type, count(*) AS count, sum(coalesce(stake, 0)) AS stake,
         sum(CASE WHEN betslipstatus = 'Paid - Closed' THEN coalesce(stake, 0) - coalesce(winnings, 0) ELSE 0 END) AS revenue,
         sum(CASE WHEN betslipstatus = 'Paid - Closed' THEN coalesce(stake, 0) ELSE 0 END) AS settled
  FROM cur WHERE CAST(placementdate AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' AND betsliptype IS NOT NULL GROUP BY 1)
SELECT type, CAST(count AS BIGINT) AS count,
       100.0 * CAST(count AS DOUBLE) / CAST(sum(count) OVER () AS DOUBLE) AS pct,
       CAST(stake AS DOUBLE) AS stake, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN settled = 0 THEN 0.0 ELSE 100.0 * CAST(revenue AS DOUBLE) / CAST(settled AS DOUBLE) END AS margin_pct
FROM g ORDER BY count DESC, type LIMIT 10
