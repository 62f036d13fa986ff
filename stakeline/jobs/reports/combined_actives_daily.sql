-- Sportsbook plus casino actives per day.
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
  FROM bs_j), cas_cur AS (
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
  FROM cas_cur WHERE placementdate IS NOT NULL GROUP BY 1)
SELECT coalesce(b.date, c.date) AS date,
       CAST(coalesce(b.actives_sports, 0) + coalesce(c.casino_actives, 0) AS BIGINT) AS actives
FROM bsd b FULL OUTER JOIN cd c ON b.date = c.date
