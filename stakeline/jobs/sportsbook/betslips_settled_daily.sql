-- Payment-day results of current betslips whose status is exactly 'Paid - Closed'.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY betslipid
      ORDER BY __cursor__ DESC NULLS LAST, dateversion DESC NULLS LAST, detaildateversion DESC NULLS LAST,
               paymentdate DESC NULLS LAST, placementdate DESC NULLS LAST, betslipstatus DESC NULLS LAST,
               outcometype DESC NULLS LAST, stake DESC NULLS LAST, winnings DESC NULLS LAST,
               userid DESC NULLS LAST, betsliptype DESC NULLS LAST, bookmakerid DESC NULLS LAST,
               userwinnings DESC NULLS LAST, credittype DESC NULLS LAST) AS rn
    FROM betslips) WHERE rn = 1), settled AS (
  SELECT CAST(paymentdate AS DATE) AS date,
         sum(coalesce(stake, 0)) AS s, sum(coalesce(winnings, 0)) AS w,
         sum(CASE WHEN outcometype = 'Winning' THEN coalesce(stake, 0) ELSE 0 END) AS ws,
         sum(CASE WHEN outcometype = 'Cancelled' THEN coalesce(stake, 0) ELSE 0 END) AS cs,
         count(*) AS n,
         count(*) FILTER (WHERE outcometype = 'Winning') AS nw,
         count(*) FILTER (WHERE outcometype = 'Cancelled') AS nc
  FROM cur WHERE betslipstatus = 'Paid - Closed' AND paymentdate IS NOT NULL
  GROUP BY 1)
SELECT date, CAST(s AS DOUBLE) AS settled_stake, CAST(w AS DOUBLE) AS settled_winnings, CAST(s - w AS DOUBLE) AS ggr,
       CASE WHEN s = 0 THEN 0.0 ELSE CAST(s - w AS DOUBLE) / CAST(s AS DOUBLE) END AS hold_pct,
       CASE WHEN s = 0 THEN 0.0 ELSE CAST(ws AS DOUBLE) / CAST(s AS DOUBLE) END AS win_rate,
       CASE WHEN s = 0 THEN 0.0 ELSE CAST(cs AS DOUBLE) / CAST(s AS DOUBLE) END AS cancel_rate,
       CAST(n AS BIGINT) AS betslips_settled_count, CAST(nw AS BIGINT) AS betslips_won_count,
       CAST(nc AS BIGINT) AS betslips_cancelled_count
FROM settled
