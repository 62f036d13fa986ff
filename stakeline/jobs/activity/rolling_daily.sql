-- Dense daily calendar of bettors, slips, 30-day distinct bettors, settled stake and GGR (brute-force range joins).
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY betslipid
      ORDER BY __cursor__ DESC NULLS LAST, dateversion DESC NULLS LAST, detaildateversion DESC NULLS LAST,
               paymentdate DESC NULLS LAST, placementdate DESC NULLS LAST, betslipstatus DESC NULLS LAST,
               outcometype DESC NULLS LAST, stake DESC NULLS LAST, winnings DESC NULLS LAST,
               userid DESC NULLS LAST, betsliptype DESC NULLS LAST, bookmakerid DESC NULLS LAST,
               userwinnings DESC NULLS LAST, credittype DESC NULLS LAST) AS rn
    FROM betslips) WHERE rn = 1),
pd AS (SELECT userid, CAST(placementdate AS DATE) AS d FROM cur WHERE placementdate IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series((SELECT min(d) FROM pd), (SELECT max(d) FROM pd), INTERVAL 1 DAY)) AS DATE) AS date),
daily AS (SELECT d, count(DISTINCT userid) AS bettors, count(*) AS bets FROM pd GROUP BY d),
act AS (
  SELECT cal.date, count(DISTINCT pd.userid) AS active
  FROM cal LEFT JOIN pd ON pd.d BETWEEN cal.date - INTERVAL 29 DAY AND cal.date GROUP BY cal.date),
paid AS (
  SELECT CAST(paymentdate AS DATE) AS d, sum(coalesce(stake, 0)) AS s, sum(coalesce(stake, 0) - coalesce(winnings, 0)) AS g
  FROM cur WHERE betslipstatus = 'Paid - Closed' AND paymentdate IS NOT NULL GROUP BY 1),
money AS (
  SELECT cal.date, coalesce(sum(s), 0) AS s30, coalesce(sum(g), 0) AS g30
  FROM cal LEFT JOIN paid ON paid.d BETWEEN cal.date - INTERVAL 29 DAY AND cal.date GROUP BY cal.date)
SELECT cal.date, CAST(coalesce(bettors, 0) AS BIGINT) AS bettors_daily, CAST(coalesce(bets, 0) AS BIGINT) AS bets_daily,
       CAST(active AS BIGINT) AS active_bettors_30d, CAST(s30 AS DOUBLE) AS settled_stake_30d, CAST(g30 AS DOUBLE) AS ggr_30d,
       CASE WHEN active = 0 THEN 0.0 ELSE CAST(s30 AS DOUBLE) / active END AS stake_per_active_30d,
       CASE WHEN active = 0 THEN 0.0 ELSE CAST(g30 AS DOUBLE) / active END AS ggr_per_active_30d
FROM cal LEFT JOIN daily ON cal.date = daily.d JOIN act ON cal.date = act.date JOIN money ON cal.date = money.date
