-- Current non-test players, their all-time settled sportsbook plus casino GGR and player share per country label.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY betslipid
      ORDER BY __cursor__ DESC NULLS LAST, dateversion DESC NULLS LAST, detaildateversion DESC NULLS LAST,
               paymentdate DESC NULLS LAST, placementdate DESC NULLS LAST, betslipstatus DESC NULLS LAST,
               outcometype DESC NULLS LAST, stake DESC NULLS LAST, winnings DESC NULLS LAST,
               userid DESC NULLS LAST, betsliptype DESC NULLS LAST, bookmakerid DESC NULLS LAST,
               userwinnings DESC NULLS LAST, credittype DESC NULLS LAST) AS rn
    FROM betslips) WHERE rn = 1), cas_cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY casinoid
      ORDER BY __cursor__ DESC NULLS LAST, insertdate DESC NULLS LAST, placementdate DESC NULLS LAST,
               stake DESC NULLS LAST, winnings DESC NULLS LAST, betsnumber DESC NULLS LAST, userid DESC NULLS LAST,
               providername DESC NULLS LAST, bookmakerprovidername DESC NULLS LAST, providerid DESC NULLS LAST,
               casinotype DESC NULLS LAST, casinotypeid DESC NULLS LAST, currencyid DESC NULLS LAST,
               bonus DESC NULLS LAST, jackpot DESC NULLS LAST, jackpotcontribution DESC NULLS LAST) AS rn
    FROM casino_play) WHERE rn = 1),
cd AS (
  SELECT CAST(placementdate AS DATE) AS date, CAST(sum(coalesce(stake, 0)) AS DOUBLE) AS casino_stake,
         CAST(sum(coalesce(winnings, 0)) AS DOUBLE) AS casino_winnings,
         CAST(sum(coalesce(stake, 0)) - sum(coalesce(winnings, 0)) AS DOUBLE) AS casino_ggr,
         CAST(sum(coalesce(betsnumber, 0)) AS BIGINT) AS casino_bets,
         CAST(count(DISTINCT userid) AS BIGINT) AS casino_actives
  FROM cas_cur WHERE placementdate IS NOT NULL GROUP BY 1),
facts AS (
  SELECT userid, paymentdate AS ts, coalesce(stake, 0) - coalesce(winnings, 0) AS ggr FROM cur
  WHERE betslipstatus = 'Paid - Closed'
  UNION ALL
  SELECT userid, placementdate AS ts, coalesce(stake, 0) - coalesce(winnings, 0) AS ggr FROM cas_cur),
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY dateversion DESC NULLS LAST, detaildateversion DESC NULLS LAST, creationdate DESC NULLS LAST,
               lastlogin DESC NULLS LAST, testuser DESC NULLS LAST, userprofileid DESC NULLS LAST,
               userprofile DESC NULLS LAST, userstatus DESC NULLS LAST, usertype DESC NULLS LAST,
               country DESC NULLS LAST, countryid DESC NULLS LAST, province DESC NULLS LAST, city DESC NULLS LAST,
               zipcode DESC NULLS LAST, lasttransactiondate DESC NULLS LAST, balance DESC NULLS LAST,
               credit DESC NULLS LAST, __cursor__ DESC NULLS LAST) AS rn
    FROM players WHERE coalesce(testuser, 0) <> 1) WHERE rn = 1),
pu AS (SELECT userid, sum(ggr) AS ggr FROM facts GROUP BY userid),
u AS (SELECT userid, coalesce(nullif(regexp_replace(country, '^\s+|\s+$', '', 'g'), ''), 'Unknown') AS country FROM p),
g AS (SELECT country, count(*) AS players, coalesce(sum(pu.ggr), 0) AS ggr FROM u LEFT JOIN pu ON u.userid = pu.userid GROUP BY country)
SELECT country,
       CASE WHEN lower(country) IN ('nigeria', 'ghana') THEN 'west'
            WHEN lower(country) IN ('kenya', 'uganda') THEN 'east'
            WHEN lower(country) IN ('zambia', 'south africa') THEN 'southern' END AS territory,
       CAST(players AS BIGINT) AS players, CAST(ggr AS DOUBLE) AS ggr,
       100.0 * players / greatest(sum(players) OVER (), 1) AS pct
FROM g
