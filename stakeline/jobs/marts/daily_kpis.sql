-- Registrations aligned with the sportsbook mart, plus RFM counts (as of the newest day's midnight) on that day only.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY betslipid
      ORDER BY __cursor__ DESC NULLS LAST, dateversion DESC NULLS LAST, detaildateversion DESC NULLS LAST,
               paymentdate DESC NULLS LAST, placementdate DESC NULLS LAST, betslipstatus DESC NULLS LAST,
               outcometype DESC NULLS LAST, stake DESC NULLS LAST, winnings DESC NULLS LAST,
               userid DESC NULLS LAST, betsliptype DESC NULLS LAST, bookmakerid DESC NULLS LAST,
               userwinnings DESC NULLS LAST, credittype DESC NULLS LAST) AS rn
    FROM betslips) WHERE rn = 1), bs_placed AS (
  SELECT CAST(placementdate AS DATE) AS date, count(DISTINCT userid) AS a, count(*) AS c,
         sum(coalesce(stake, 0)) AS ps,
         sum(CASE WHEN betslipstatus = 'In Progress' THEN coalesce(stake, 0) ELSE 0 END) AS oe
  FROM cur WHERE placementdate IS NOT NULL GROUP BY 1),
bs_settled AS (
  SELECT CAST(paymentdate AS DATE) AS date,
         sum(coalesce(stake, 0)) AS s, sum(coalesce(winnings, 0)) AS w,
         sum(CASE WHEN outcometype = 'Winning' THEN coalesce(stake, 0) ELSE 0 END) AS ws,
         sum(CASE WHEN outcometype = 'Cancelled' THEN coalesce(stake, 0) ELSE 0 END) AS cs,
         count(*) AS n, count(*) FILTER (WHERE outcometype = 'Winning') AS nw,
         count(*) FILTER (WHERE outcometype = 'Cancelled') AS nc
  FROM cur WHERE betslipstatus = 'Paid - Closed' AND paymentdate IS NOT NULL GROUP BY 1),
bs_j AS (
  SELECT coalesce(p.date, s.date) AS date, coalesce(a, 0) AS a, coalesce(c, 0) AS c, coalesce(ps, 0) AS ps,
         coalesce(oe, 0) AS oe, coalesce(s.s, 0) AS s, coalesce(w, 0) AS w, coalesce(ws, 0) AS ws,
         coalesce(cs, 0) AS cs, coalesce(n, 0) AS n, coalesce(nw, 0) AS nw, coalesce(nc, 0) AS nc
  FROM bs_placed p FULL OUTER JOIN bs_settled s ON p.date = s.date),
bsd AS (
  SELECT date, CAST(a AS BIGINT) AS actives_sports, CAST(c AS BIGINT) AS betslips_count,
         CAST(ps AS DOUBLE) AS placed_stake, CAST(oe AS DOUBLE) AS open_exposure_stake,
         CAST(s AS DOUBLE) AS settled_stake, CAST(w AS DOUBLE) AS settled_winnings, CAST(s - w AS DOUBLE) AS ggr,
         CASE WHEN s = 0 THEN 0.0 ELSE CAST(s - w AS DOUBLE) / CAST(s AS DOUBLE) END AS hold_pct,
         CASE WHEN s = 0 THEN 0.0 ELSE CAST(ws AS DOUBLE) / CAST(s AS DOUBLE) END AS win_rate,
         CASE WHEN s = 0 THEN 0.0 ELSE CAST(cs AS DOUBLE) / CAST(s AS DOUBLE) END AS cancel_rate,
         CAST(n AS BIGINT) AS betslips_settled_count, CAST(nw AS BIGINT) AS betslips_won_count,
         CAST(nc AS BIGINT) AS betslips_cancelled_count
  FROM bs_j), reg_first AS (
  SELECT userid, min(creationdate) AS c FROM players
  WHERE coalesce(testuser, 0) <> 1 AND creationdate IS NOT NULL GROUP BY userid),
rd AS (SELECT CAST(c AS DATE) AS date, CAST(count(*) AS BIGINT) AS registrations FROM reg_first GROUP BY 1), dk0 AS (
  SELECT coalesce(r.date, b.date) AS date, CAST(coalesce(registrations, 0) AS BIGINT) AS registrations,
         coalesce(actives_sports, 0) AS actives_sports, coalesce(betslips_count, 0) AS betslips_count,
         coalesce(placed_stake, 0.0) AS placed_stake, coalesce(open_exposure_stake, 0.0) AS open_exposure_stake,
         coalesce(settled_stake, 0.0) AS settled_stake, coalesce(settled_winnings, 0.0) AS settled_winnings,
         coalesce(ggr, 0.0) AS ggr, coalesce(hold_pct, 0.0) AS hold_pct, coalesce(win_rate, 0.0) AS win_rate,
         coalesce(cancel_rate, 0.0) AS cancel_rate, coalesce(betslips_settled_count, 0) AS betslips_settled_count,
         coalesce(betslips_won_count, 0) AS betslips_won_count,
         coalesce(betslips_cancelled_count, 0) AS betslips_cancelled_count
  FROM rd r FULL OUTER JOIN bsd b ON r.date = b.date), p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY dateversion DESC NULLS LAST, detaildateversion DESC NULLS LAST, creationdate DESC NULLS LAST,
               lastlogin DESC NULLS LAST, testuser DESC NULLS LAST, userprofileid DESC NULLS LAST,
               userprofile DESC NULLS LAST, userstatus DESC NULLS LAST, usertype DESC NULLS LAST,
               country DESC NULLS LAST, countryid DESC NULLS LAST, province DESC NULLS LAST, city DESC NULLS LAST,
               zipcode DESC NULLS LAST, lasttransactiondate DESC NULLS LAST, balance DESC NULLS LAST,
               credit DESC NULLS LAST, __cursor__ DESC NULLS LAST) AS rn
    FROM players WHERE coalesce(testuser, 0) <> 1) WHERE rn = 1),
as_of_t AS (SELECT (SELECT CAST(max(date) AS TIMESTAMP) FROM dk0) AS a),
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
  FROM f0 CROSS JOIN basis), pos AS (
  SELECT *,
         row_number() OVER (ORDER BY recency_days DESC, userid) AS rp,
         row_number() OVER (ORDER BY frequency_30d, userid) AS fp,
         row_number() OVER (ORDER BY monetary_30d, userid) AS mp,
         count(*) OVER () AS n,
         min(recency_days) OVER () = max(recency_days) OVER () AS rc,
         min(frequency_30d) OVER () = max(frequency_30d) OVER () AS fc,
         min(monetary_30d) OVER () = max(monetary_30d) OVER () AS mc
  FROM feats),
sc AS (
  SELECT * EXCLUDE (rp, fp, mp, n, rc, fc, mc),
         CAST(CASE WHEN n <= 1 OR rc THEN 3 ELSE greatest(1, (5 * (rp - 1) + n - 2) // (n - 1)) END AS INTEGER) AS r_score,
         CAST(CASE WHEN n <= 1 OR fc THEN 3 ELSE greatest(1, (5 * (fp - 1) + n - 2) // (n - 1)) END AS INTEGER) AS f_score,
         CAST(CASE WHEN n <= 1 OR mc THEN 3 ELSE greatest(1, (5 * (mp - 1) + n - 2) // (n - 1)) END AS INTEGER) AS m_score
  FROM pos),
rfm AS (
  SELECT *, CAST(100 * r_score + 10 * f_score + m_score AS INTEGER) AS rfm_score,
         CASE WHEN r_score = 5 AND f_score = 5 AND m_score = 5 THEN 'Champions'
              WHEN f_score >= 4 AND m_score = 5 THEN 'Big Spenders'
              WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 3 THEN 'Loyal'
              WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
              WHEN r_score <= 2 AND f_score <= 2 THEN 'Dormant'
              ELSE 'Mid' END AS segment
  FROM sc), snap AS (
  SELECT CAST(count(*) FILTER (WHERE segment = 'Champions') AS BIGINT) AS rfm_champions,
         CAST(count(*) FILTER (WHERE segment = 'Loyal') AS BIGINT) AS rfm_loyal,
         CAST(count(*) FILTER (WHERE segment = 'Big Spenders') AS BIGINT) AS rfm_big_spenders,
         CAST(count(*) FILTER (WHERE segment = 'Mid') AS BIGINT) AS rfm_mid,
         CAST(count(*) FILTER (WHERE segment = 'At Risk') AS BIGINT) AS rfm_at_risk,
         CAST(count(*) FILTER (WHERE segment = 'Dormant') AS BIGINT) AS rfm_dormant,
         CAST(count(*) FILTER (WHERE recency_days <= 7) AS BIGINT) AS rfm_active_7d,
         CAST(count(*) FILTER (WHERE recency_days <= 30) AS BIGINT) AS rfm_active_30d,
         CAST(count(*) FILTER (WHERE recency_days > 30) AS BIGINT) AS rfm_dormant_30d
  FROM rfm),
dk AS (
  SELECT dk0.*,
         CASE WHEN dk0.date = (SELECT max(date) FROM dk0) THEN s.rfm_champions ELSE 0 END AS rfm_champions,
         CASE WHEN dk0.date = (SELECT max(date) FROM dk0) THEN s.rfm_loyal ELSE 0 END AS rfm_loyal,
         CASE WHEN dk0.date = (SELECT max(date) FROM dk0) THEN s.rfm_big_spenders ELSE 0 END AS rfm_big_spenders,
         CASE WHEN dk0.date = (SELECT max(date) FROM dk0) THEN s.rfm_mid ELSE 0 END AS rfm_mid,
         CASE WHEN dk0.date = (SELECT max(date) FROM dk0) THEN s.rfm_at_risk ELSE 0 END AS rfm_at_risk,
         CASE WHEN dk0.date = (SELECT max(date) FROM dk0) THEN s.rfm_dormant ELSE 0 END AS rfm_dormant,
         CASE WHEN dk0.date = (SELECT max(date) FROM dk0) THEN s.rfm_active_7d ELSE 0 END AS rfm_active_7d,
         CASE WHEN dk0.date = (SELECT max(date) FROM dk0) THEN s.rfm_active_30d ELSE 0 END AS rfm_active_30d,
         CASE WHEN dk0.date = (SELECT max(date) FROM dk0) THEN s.rfm_dormant_30d ELSE 0 END AS rfm_dormant_30d
  FROM dk0 CROSS JOIN snap s)
SELECT date, registrations, CAST(actives_sports AS BIGINT) AS actives_sports, CAST(betslips_count AS BIGINT) AS betslips_count,
       placed_stake, open_exposure_stake, settled_stake, settled_winnings, ggr, hold_pct, win_rate, cancel_rate,
       CAST(betslips_settled_count AS BIGINT) AS betslips_settled_count,
       CAST(betslips_won_count AS BIGINT) AS betslips_won_count,
       CAST(betslips_cancelled_count AS BIGINT) AS betslips_cancelled_count,
       CAST(rfm_champions AS BIGINT) AS rfm_champions, CAST(rfm_loyal AS BIGINT) AS rfm_loyal,
       CAST(rfm_big_spenders AS BIGINT) AS rfm_big_spenders, CAST(rfm_mid AS BIGINT) AS rfm_mid,
       CAST(rfm_at_risk AS BIGINT) AS rfm_at_risk, CAST(rfm_dormant AS BIGINT) AS rfm_dormant,
       CAST(rfm_active_7d AS BIGINT) AS rfm_active_7d, CAST(rfm_active_30d AS BIGINT) AS rfm_active_30d,
       CAST(rfm_dormant_30d AS BIGINT) AS rfm_dormant_30d
FROM dk
