-- Registrations aligned with placement-day bettors, turnover and GGR of every current slip.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY betslipid
      ORDER BY __cursor__ DESC NULLS LAST, dateversion DESC NULLS LAST, detaildateversion DESC NULLS LAST,
               paymentdate DESC NULLS LAST, placementdate DESC NULLS LAST, betslipstatus DESC NULLS LAST,
               outcometype DESC NULLS LAST, stake DESC NULLS LAST, winnings DESC NULLS LAST,
               userid DESC NULLS LAST, betsliptype DESC NULLS LAST, bookmakerid DESC NULLS LAST,
               userwinnings DESC NULLS LAST, credittype DESC NULLS LAST) AS rn
    FROM betslips) WHERE rn = 1), reg_first AS (
  SELECT userid, min(creationdate) AS c FROM players
  WHERE coalesce(testuser, 0) <> 1 AND creationdate IS NOT NULL GROUP BY userid),
rd AS (SELECT CAST(c AS DATE) AS date, CAST(count(*) AS BIGINT) AS registrations FROM reg_first GROUP BY 1),
pb AS (
  SELECT CAST(placementdate AS DATE) AS date, count(DISTINCT userid) AS a, sum(coalesce(stake, 0)) AS s,
         sum(coalesce(winnings, 0)) AS w
  FROM cur WHERE placementdate IS NOT NULL GROUP BY 1)
SELECT coalesce(r.date, pb.date) AS date, CAST(coalesce(registrations, 0) AS BIGINT) AS registrations,
       CAST(coalesce(a, 0) AS BIGINT) AS actives_sports, coalesce(CAST(s AS DOUBLE), 0.0) AS turnover,
       coalesce(CAST(s - w AS DOUBLE), 0.0) AS ggr
FROM rd r FULL OUTER JOIN pb ON r.date = pb.date
