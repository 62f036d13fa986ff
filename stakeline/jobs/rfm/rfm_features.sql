-- RFM features of every current non-test player as of 2024-06-30 00:00.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY betslipid
      ORDER BY __cursor__ DESC NULLS LAST, dateversion DESC NULLS LAST, detaildateversion DESC NULLS LAST,
               paymentdate DESC NULLS LAST, placementdate DESC NULLS LAST, betslipstatus DESC NULLS LAST,
               outcometype DESC NULLS LAST, stake DESC NULLS LAST, winnings DESC NULLS LAST,
               userid DESC NULLS LAST, betsliptype DESC NULLS LAST, bookmakerid DESC NULLS LAST,
               userwinnings DESC NULLS LAST, credittype DESC NULLS LAST) AS rn
    FROM betslips) WHERE rn = 1), p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY dateversion DESC NULLS LAST, detaildateversion DESC NULLS LAST, creationdate DESC NULLS LAST,
               lastlogin DESC NULLS LAST, testuser DESC NULLS LAST, userprofileid DESC NULLS LAST,
               userprofile DESC NULLS LAST, userstatus DESC NULLS LAST, usertype DESC NULLS LAST,
               country DESC NULLS LAST, countryid DESC NULLS LAST, province DESC NULLS LAST, city DESC NULLS LAST,
               zipcode DESC NULLS LAST, lasttransactiondate DESC NULLS LAST, balance DESC NULLS LAST,
               credit DESC NULLS LAST, __cursor__ DESC NULLS LAST) AS rn
    FROM players WHERE coalesce(testuser, 0) <> 1) WHERE rn = 1),
as_of_t AS (SELECT TIMESTAMP '2024-06-30 00:00:00' AS a),
bets AS (
  SELECT userid, count(*) AS n,
         sum(CASE WHEN betslipstatus = 'Paid - Closed' THEN coalesce(stake, 0) ELSE 0 END) AS s,
         sum(CASE WHEN betslipstatus = 'Paid - Closed' THEN coalesce(winnings, 0) ELSE 0 END) AS w
  FROM cur, as_of_t WHERE paymentdate BETWEEN a - INTERVAL 30 DAY AND a + INTERVAL 1 DAY GROUP BY userid),
lg AS (
  SELECT userid, max(logindate) AS last,
         count(*) FILTER (WHERE logindate BETWEEN a - INTERVAL 30 DAY AND a + INTERVAL 1 DAY) AS sess
  FROM logins, as_of_t WHERE userid IS NOT NULL GROUP BY userid),
anylog AS (SELECT count(*) > 0 AS anyl FROM logins),
f0 AS (
  SELECT p.userid, p.userstatus, CASE WHEN anyl THEN lg.last ELSE CAST(p.lastlogin AS TIMESTAMP) END AS last_login_dt,
         CAST(coalesce(sess, 0) AS BIGINT) AS sessions_30d, CAST(coalesce(n, 0) AS BIGINT) AS bets_30d,
         coalesce(s, 0) AS s, coalesce(w, 0) AS w, a
  FROM p LEFT JOIN bets ON p.userid = bets.userid LEFT JOIN lg ON p.userid = lg.userid CROSS JOIN anylog CROSS JOIN as_of_t),
basis AS (SELECT coalesce(bool_or(sessions_30d > 0), false) AS bys FROM f0),
feats AS (
  SELECT userid, userstatus, last_login_dt,
         CAST(CASE WHEN last_login_dt IS NULL THEN 365
                   ELSE least(greatest(date_diff('day', CAST(last_login_dt AS DATE), CAST(a AS DATE)), 0), 365) END AS INTEGER) AS recency_days,
         sessions_30d, bets_30d,
         CASE WHEN bys THEN sessions_30d ELSE bets_30d END AS frequency_30d,
         CASE WHEN bys THEN 'sessions' ELSE 'bets' END AS frequency_basis,
         CAST(s AS DOUBLE) AS settled_stake_30d, CAST(w AS DOUBLE) AS settled_winnings_30d,
         CAST(s - w AS DOUBLE) AS ggr_30d, CAST(s AS DOUBLE) AS monetary_30d
  FROM f0 CROSS JOIN basis)
SELECT userid, userstatus, last_login_dt, recency_days, sessions_30d, bets_30d, frequency_30d, frequency_basis,
       settled_stake_30d, settled_winnings_30d, ggr_30d, monetary_30d FROM feats
