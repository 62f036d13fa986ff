-- Current betslips placed in March 2024 per stored status.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY betslipid
      ORDER BY __cursor__ DESC NULLS LAST, dateversion DESC NULLS LAST, detaildateversion DESC NULLS LAST,
               paymentdate DESC NULLS LAST, placementdate DESC NULLS LAST, betslipstatus DESC NULLS LAST,
               outcometype DESC NULLS LAST, stake DESC NULLS LAST, winnings DESC NULLS LAST,
               userid DESC NULLS LAST, betsliptype DESC NULLS LAST, bookmakerid DESC NULLS LAST,
               userwinnings DESC NULLS LAST, credittype DESC NULLS LAST) AS rn
    FROM betslips) WHERE rn = 1)
SELECT betslipstatus AS status, CAST(NULL AS INTEGER) AS status_id, CAST(count(*) AS BIGINT) AS count
FROM cur WHERE CAST(placementdate AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' AND betslipstatus IS NOT NULL
GROUP BY 1
