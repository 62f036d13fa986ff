-- Current transfers with deposit / withdrawal marks (rule chosen once for the whole table), absolute amount and status bucket.
WITH cur AS (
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
  FROM t CROSS JOIN rule)
SELECT transactionid, userid, subjectid, managerid, currencyexchangeid, reasonid, transactionmanagementstatusid,
       transactionamounttypeid, currencyid, amount, balanceatlasttransaction, date, dateversion,
       transactionmanagementstatus, transactionamounttype, description, notes, managerusername, __cursor__,
       is_deposit, is_withdrawal, amount_abs, status_bucket
FROM c
