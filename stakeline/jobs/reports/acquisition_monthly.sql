-- Monthly registrations and FTDs on the KPI-mart calendar over its last twelve months, with fixed-ratio estimates.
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
  FROM rd r FULL OUTER JOIN bsd b ON r.date = b.date), ftd_first AS (
  SELECT idutente AS userid, min(dataprimodeposito) AS fd FROM first_deposits
  WHERE idutente IS NOT NULL AND dataprimodeposito IS NOT NULL GROUP BY idutente),
fdd AS (SELECT CAST(fd AS DATE) AS date, CAST(count(*) AS BIGINT) AS ftds FROM ftd_first GROUP BY 1),
s AS (SELECT dk0.date, registrations, coalesce(ftds, 0) AS ftds FROM dk0 LEFT JOIN fdd ON dk0.date = fdd.date),
m AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(registrations) AS registrations, sum(ftds) AS ftds
  FROM s
  WHERE CAST(date_trunc('month', date) AS DATE) >= CAST(date_trunc('month', (SELECT max(date) FROM dk0)) - INTERVAL 11 MONTH AS DATE)
  GROUP BY 1)
SELECT month, CAST(registrations AS BIGINT) AS registrations, CAST(ftds AS BIGINT) AS ftds,
       CAST(floor(0.12 * ftds + 0.5) AS BIGINT) AS vftds, CAST(floor(0.04 * ftds + 0.5) AS BIGINT) AS top_ftds
FROM m
