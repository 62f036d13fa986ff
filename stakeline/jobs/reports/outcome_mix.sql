-- Estimated open, won, lost and cancelled slips for March 2024.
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
  FROM bs_j),
a AS (
  SELECT coalesce(sum(betslips_count), 0) AS n, CAST(coalesce(sum(CAST(open_exposure_stake AS DECIMAL(38,4))), 0) AS DOUBLE) AS e, CAST(coalesce(sum(CAST(settled_stake AS DECIMAL(38,4))), 0) AS DOUBLE) AS s,
         coalesce(sum(betslips_settled_count), 0) AS sc, coalesce(sum(betslips_won_count), 0) AS wc,
         coalesce(sum(betslips_cancelled_count), 0) AS cc,
         coalesce(sum(win_rate * settled_stake), 0.0) AS wsum, coalesce(sum(cancel_rate * settled_stake), 0.0) AS csum
  FROM bsd WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'),
o AS (SELECT *, CASE WHEN s + e = 0 THEN 0 ELSE CAST(floor(n * e / (s + e) + 0.5) AS BIGINT) END AS open FROM a),
k AS (
  SELECT *,
         CASE WHEN sc > 0 THEN wc ELSE CAST(floor(CASE WHEN s = 0 THEN 0.0 ELSE wsum / s END * (n - open) + 0.5) AS BIGINT) END AS won,
         CASE WHEN sc > 0 THEN cc ELSE CAST(floor(CASE WHEN s = 0 THEN 0.0 ELSE csum / s END * (n - open) + 0.5) AS BIGINT) END AS cancelled
  FROM o),
l AS (SELECT *, CASE WHEN sc > 0 THEN sc - won - cancelled ELSE n - open - won - cancelled END AS lost FROM k),
r AS (
  SELECT 'Open' AS status, 1 AS status_id, open AS count FROM l UNION ALL
  SELECT 'Won', 5, won FROM l UNION ALL
  SELECT 'Lost', 6, lost FROM l UNION ALL
  SELECT 'Cancelled', 4, cancelled FROM l)
SELECT status, CAST(status_id AS INTEGER) AS status_id, CAST(greatest(count, 0) AS BIGINT) AS count
FROM r WHERE greatest(count, 0) > 0
