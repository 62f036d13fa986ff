-- Placement-day bettors, slips, stake and open exposure of current betslips.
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
SELECT CAST(placementdate AS DATE) AS date,
       CAST(count(DISTINCT userid) AS BIGINT) AS actives_sports,
       CAST(count(*) AS BIGINT) AS betslips_count,
       CAST(sum(coalesce(stake, 0)) AS DOUBLE) AS placed_stake,
       CAST(sum(CASE WHEN betslipstatus = 'In Progress' THEN coalesce(stake, 0) ELSE 0 END) AS DOUBLE) AS open_exposure_stake
FROM cur WHERE placementdate IS NOT NULL
GROUP BY 1
