-- Margin and conversion percentages of the March 2024 overview report.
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
  FROM cas_cur WHERE placementdate IS NOT NULL GROUP BY 1), tx_cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transactionid
      ORDER BY __cursor__ DESC NULLS LAST, dateversion DESC NULLS LAST, date DESC NULLS LAST,
               transactionmanagementstatus DESC NULLS LAST, transactionamounttypeid DESC NULLS LAST,
               transactionamounttype DESC NULLS LAST, amount DESC NULLS LAST, userid DESC NULLS LAST,
               reasonid DESC NULLS LAST, subjectid DESC NULLS LAST, managerid DESC NULLS LAST,
               currencyexchangeid DESC NULLS LAST, transactionmanagementstatusid DESC NULLS LAST,
               currencyid DESC NULLS LAST, balanceatlasttransaction DESC NULLS LAST, description DESC NULLS LAST,
               notes DESC NULLS LAST, managerusername DESC NULLS LAST) AS rn
    FROM transfers) WHERE rn = 1),
tx_t AS (
  SELECT *,
         coalesce(regexp_matches(lower(trim(transactionamounttype)), 'deposit|depo|ricaric|top\s*up'), false) AS dep_text,
         coalesce(regexp_matches(lower(trim(transactionamounttype)), 'withdraw|preliev|cash\s*out|payout'), false) AS wd_text
  FROM tx_cur),
tx_rule AS (
  SELECT coalesce(bool_or(transactionamounttypeid IN (1, 2)), false) AS use_id,
         coalesce(bool_or(dep_text OR wd_text), false) AS use_text
  FROM tx_t),
tx_c AS (
  SELECT tx_t.*,
         coalesce(CASE WHEN use_id THEN transactionamounttypeid = 1 WHEN use_text THEN dep_text
                       ELSE coalesce(amount, 0) > 0 END, false) AS is_deposit,
         coalesce(CASE WHEN use_id THEN transactionamounttypeid = 2 WHEN use_text THEN wd_text
                       ELSE coalesce(amount, 0) < 0 END, false) AS is_withdrawal,
         abs(coalesce(amount, 0)) AS amount_abs,
         CASE WHEN lower(transactionmanagementstatus) LIKE '%system%' THEN 'system'
              WHEN lower(transactionmanagementstatus) LIKE '%pending%' THEN 'pending'
              WHEN lower(transactionmanagementstatus) LIKE '%accept%' THEN 'accepted'
              ELSE 'other_status' END AS status_bucket
  FROM tx_t CROSS JOIN tx_rule),
td AS (
  SELECT CAST(date AS DATE) AS date,
         CAST(sum(CASE WHEN is_deposit THEN amount_abs ELSE 0 END) AS DOUBLE) AS deposits,
         CAST(sum(CASE WHEN is_withdrawal THEN amount_abs ELSE 0 END) AS DOUBLE) AS withdrawals,
         CAST(sum(CASE WHEN is_deposit THEN amount_abs ELSE 0 END) - sum(CASE WHEN is_withdrawal THEN amount_abs ELSE 0 END) AS DOUBLE) AS net_deposits,
         CAST(count(*) AS BIGINT) AS tx_count,
         CAST(count(DISTINCT CASE WHEN is_deposit THEN userid END) AS BIGINT) AS unique_depositors,
         CAST(count(*) FILTER (WHERE status_bucket = 'accepted') AS BIGINT) AS tx_count_accepted,
         CAST(count(*) FILTER (WHERE status_bucket = 'pending') AS BIGINT) AS tx_count_pending,
         CAST(count(*) FILTER (WHERE status_bucket = 'system') AS BIGINT) AS tx_count_system,
         CAST(count(*) FILTER (WHERE status_bucket = 'other_status') AS BIGINT) AS tx_count_other_status
  FROM tx_c WHERE date IS NOT NULL GROUP BY 1), bon_cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY bonusid
      ORDER BY __cursor__ DESC NULLS LAST, dateversion DESC NULLS LAST, insertdate DESC NULLS LAST,
               bonusstatusid DESC NULLS LAST, bonusstatus DESC NULLS LAST, amount DESC NULLS LAST,
               userid DESC NULLS LAST, campaignid DESC NULLS LAST, mastercampaignid DESC NULLS LAST,
               currencyexchangeid DESC NULLS LAST, currencyid DESC NULLS LAST, manual DESC NULLS LAST,
               calculationbaseamount DESC NULLS LAST, expirydate DESC NULLS LAST) AS rn
    FROM bonus_grants) WHERE rn = 1),
bon_fdc AS (
  SELECT DISTINCT campaignid FROM campaigns
  WHERE lower(bonustype) LIKE '%first%' AND lower(bonustype) LIKE '%deposit%' AND campaignid IS NOT NULL),
bon_s AS (
  SELECT *, campaignid IN (SELECT campaignid FROM bon_fdc) AS fd FROM bon_cur
  WHERE bonusstatusid IN (2, 5) AND insertdate IS NOT NULL),
bd AS (
  SELECT CAST(insertdate AS DATE) AS date, CAST(sum(coalesce(amount, 0)) AS DOUBLE) AS bonus_credited,
         CAST(count(*) AS BIGINT) AS bonus_count, CAST(count(DISTINCT userid) AS BIGINT) AS unique_bonus_users
  FROM bon_s GROUP BY 1), reg_first AS (
  SELECT userid, min(creationdate) AS c FROM players
  WHERE coalesce(testuser, 0) <> 1 AND creationdate IS NOT NULL GROUP BY userid),
rd AS (SELECT CAST(c AS DATE) AS date, CAST(count(*) AS BIGINT) AS registrations FROM reg_first GROUP BY 1), ftd_first AS (
  SELECT idutente AS userid, min(dataprimodeposito) AS fd FROM first_deposits
  WHERE idutente IS NOT NULL AND dataprimodeposito IS NOT NULL GROUP BY idutente),
fdd AS (SELECT CAST(fd AS DATE) AS date, CAST(count(*) AS BIGINT) AS ftds FROM ftd_first GROUP BY 1),
reg AS (SELECT CAST(coalesce(sum(registrations), 0) AS BIGINT) AS registrations FROM rd WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'),
sb AS (
  SELECT CAST(coalesce(sum(actives_sports), 0) AS BIGINT) AS sports_actives,
         coalesce(sum(CAST(settled_stake AS DECIMAL(38,4))), 0) AS settled,
         coalesce(sum(CAST(placed_stake AS DECIMAL(38,4))), 0) AS placed,
         coalesce(sum(CAST(settled_winnings AS DECIMAL(38,4))), 0) AS sw,
         coalesce(sum(CAST(ggr AS DECIMAL(38,4))), 0) AS sg
  FROM bsd WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'),
ca AS (
  SELECT CAST(coalesce(sum(casino_actives), 0) AS BIGINT) AS casino_actives,
         coalesce(sum(CAST(casino_stake AS DECIMAL(38,4))), 0) AS cs,
         coalesce(sum(CAST(casino_winnings AS DECIMAL(38,4))), 0) AS cw,
         coalesce(sum(CAST(casino_ggr AS DECIMAL(38,4))), 0) AS cg
  FROM cd WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'),
tx AS (
  SELECT CAST(coalesce(sum(CAST(deposits AS DECIMAL(38,4))), 0) AS DOUBLE) AS deposits, CAST(coalesce(sum(CAST(withdrawals AS DECIMAL(38,4))), 0) AS DOUBLE) AS withdrawals, CAST(coalesce(sum(CAST(net_deposits AS DECIMAL(38,4))), 0) AS DOUBLE) AS net_deposits,
         count(*) > 0 AS has_transactions_data
  FROM td WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'),
bo AS (SELECT coalesce(sum(CAST(bonus_credited AS DECIMAL(38,4))), 0) AS bonus FROM bd WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'),
ft AS (SELECT CAST(coalesce(sum(ftds), 0) AS BIGINT) AS ftds FROM fdd WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'),
x AS (SELECT *, CASE WHEN settled = 0 THEN placed ELSE settled END AS sbt
      FROM reg, sb, ca, tx, bo, ft)
SELECT CASE WHEN CAST(sbt + cs AS DOUBLE) = 0 THEN 0.0
            ELSE 100.0 * CAST((sbt + cs) - (sw + cw) AS DOUBLE) / CAST(sbt + cs AS DOUBLE) END AS margin_pct,
       CASE WHEN registrations = 0 THEN 0.0 ELSE 100.0 * CAST(ftds AS DOUBLE) / CAST(registrations AS DOUBLE) END AS conversion_pct
FROM x
