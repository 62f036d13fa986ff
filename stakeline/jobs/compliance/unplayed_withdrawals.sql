-- Deposited money withdrawn again without play, carried from day to day for each player.
WITH RECURSIVE cur AS (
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
    FROM transfers) WHERE rn = 1), t AS (
  SELECT *,
         coalesce(regexp_matches(lower(trim(transactionamounttype)), 'deposit|depo|ricaric|top\s*up'), false) AS dep_text,
         coalesce(regexp_matches(lower(trim(transactionamounttype)), 'withdraw|preliev|cash\s*out|payout'), false) AS wd_text
  FROM cur),
rule AS (
  SELECT coalesce(bool_or(transactionamounttypeid IN (1, 2)), false) AS use_id,
         coalesce(bool_or(dep_text OR wd_text), false) AS use_text
  FROM t),
c AS (
  SELECT t.*,
         coalesce(CASE WHEN use_id THEN transactionamounttypeid = 1 WHEN use_text THEN dep_text
                       ELSE coalesce(amount, 0) > 0 END, false) AS is_deposit,
         coalesce(CASE WHEN use_id THEN transactionamounttypeid = 2 WHEN use_text THEN wd_text
                       ELSE coalesce(amount, 0) < 0 END, false) AS is_withdrawal,
         abs(coalesce(amount, 0)) AS amount_abs,
         CASE WHEN lower(transactionmanagementstatus) LIKE '%system%' THEN 'system'
              WHEN lower(transactionmanagementstatus) LIKE '%pending%' THEN 'pending'
              WHEN lower(transactionmanagementstatus) LIKE '%accept%' THEN 'accepted'
              ELSE 'other_status' END AS status_bucket
  FROM t CROSS JOIN rule),
slips AS (
  SELECT * FROM betslips QUALIFY row_number() OVER (
    PARTITION BY betslipid
    ORDER BY __cursor__ DESC NULLS LAST, dateversion DESC NULLS LAST, detaildateversion DESC NULLS LAST, paymentdate DESC NULLS LAST,
             placementdate DESC NULLS LAST, betslipstatus DESC NULLS LAST, outcometype DESC NULLS LAST, stake DESC NULLS LAST,
             winnings DESC NULLS LAST, userid DESC NULLS LAST, betsliptype DESC NULLS LAST) = 1),
rounds AS (
  SELECT * FROM casino_play QUALIFY row_number() OVER (
    PARTITION BY casinoid
    ORDER BY __cursor__ DESC NULLS LAST, insertdate DESC NULLS LAST, placementdate DESC NULLS LAST, stake DESC NULLS LAST,
             winnings DESC NULLS LAST, betsnumber DESC NULLS LAST, userid DESC NULLS LAST) = 1),
facts AS (
  SELECT userid, CAST(date AS DATE) AS date, CASE WHEN is_deposit THEN amount_abs ELSE 0 END AS dep, 0 AS stake,
         CASE WHEN is_withdrawal THEN amount_abs ELSE 0 END AS wd FROM c WHERE status_bucket IN ('accepted', 'system')
  UNION ALL SELECT userid, CAST(placementdate AS DATE), 0, coalesce(stake, 0), 0 FROM slips
    WHERE betslipstatus IS DISTINCT FROM 'Cancelled' AND outcometype IS DISTINCT FROM 'Cancelled'
  UNION ALL SELECT userid, CAST(placementdate AS DATE), 0, coalesce(stake, 0), 0 FROM rounds),
days AS (
  SELECT userid, date, sum(dep) AS dep, sum(stake) AS stake, sum(wd) AS wd, row_number() OVER (PARTITION BY userid ORDER BY date) AS n
  FROM facts WHERE userid IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2),
walk AS (
  SELECT userid, date, n, dep, stake, wd, greatest(dep - stake, 0) AS unplayed FROM days WHERE n = 1
  UNION ALL SELECT d.userid, d.date, d.n, d.dep, d.stake, d.wd, greatest(w.unplayed - least(w.unplayed, w.wd) + d.dep - d.stake, 0)
    FROM walk w JOIN days d ON d.userid = w.userid AND d.n = w.n + 1)
SELECT userid, date, CAST(dep AS DOUBLE) AS deposits, CAST(stake AS DOUBLE) AS stake, CAST(wd AS DOUBLE) AS withdrawals,
       CAST(unplayed AS DOUBLE) AS unplayed, CAST(least(unplayed, wd) AS DOUBLE) AS returned
FROM walk WHERE least(unplayed, wd) > 0
