-- Placed stake and slips per placement day, player country and bet type, with change from the group's previous day.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY betslipid
      ORDER BY __cursor__ DESC NULLS LAST, dateversion DESC NULLS LAST, detaildateversion DESC NULLS LAST,
               paymentdate DESC NULLS LAST, placementdate DESC NULLS LAST, betslipstatus DESC NULLS LAST,
               outcometype DESC NULLS LAST, stake DESC NULLS LAST, winnings DESC NULLS LAST,
               userid DESC NULLS LAST, betsliptype DESC NULLS LAST, bookmakerid DESC NULLS LAST,
               userwinnings DESC NULLS LAST, credittype DESC NULLS LAST) AS rn
    FROM betslips) WHERE rn = 1), pa AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY dateversion DESC NULLS LAST, detaildateversion DESC NULLS LAST, creationdate DESC NULLS LAST,
               lastlogin DESC NULLS LAST, testuser DESC NULLS LAST, userprofileid DESC NULLS LAST,
               userprofile DESC NULLS LAST, userstatus DESC NULLS LAST, usertype DESC NULLS LAST,
               country DESC NULLS LAST, countryid DESC NULLS LAST, province DESC NULLS LAST, city DESC NULLS LAST,
               zipcode DESC NULLS LAST, lasttransactiondate DESC NULLS LAST, balance DESC NULLS LAST,
               credit DESC NULLS LAST, __cursor__ DESC NULLS LAST) AS rn
    FROM players) WHERE rn = 1),
pud AS (
  SELECT userid, CAST(placementdate AS DATE) AS date,
         coalesce(nullif(regexp_replace(betsliptype, '^\s+|\s+$', '', 'g'), ''), 'Unknown') AS bet_type,
         sum(coalesce(stake, 0)) AS stake, count(*) AS slips
  FROM cur WHERE placementdate IS NOT NULL GROUP BY 1, 2, 3),
u AS (SELECT userid, coalesce(nullif(regexp_replace(country, '^\s+|\s+$', '', 'g'), ''), 'Unknown') AS country FROM pa),
g AS (
  SELECT date, coalesce(u.country, 'Unknown') AS country, bet_type, sum(stake) AS v, sum(slips) AS slips
  FROM pud LEFT JOIN u ON pud.userid = u.userid GROUP BY 1, 2, 3),
l AS (SELECT *, lag(v) OVER (PARTITION BY country, bet_type ORDER BY date) AS prev FROM g)
SELECT date, country, bet_type, CAST(slips AS BIGINT) AS slips, CAST(v AS DOUBLE) AS value,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE 100.0 * CAST(v - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS pct_change
FROM l
