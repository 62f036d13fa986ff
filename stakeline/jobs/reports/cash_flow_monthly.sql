-- Monthly deposits, withdrawals and net cash flow.
WITH tx_cur AS (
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
  FROM tx_c WHERE date IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(coalesce(sum(CAST(deposits AS DECIMAL(38,4))), 0) AS DOUBLE) AS deposits, CAST(coalesce(sum(CAST(withdrawals AS DECIMAL(38,4))), 0) AS DOUBLE) AS withdrawals,
       CAST(coalesce(sum(CAST(deposits AS DECIMAL(38,4))), 0) - coalesce(sum(CAST(withdrawals AS DECIMAL(38,4))), 0) AS DOUBLE) AS net
FROM td GROUP BY 1
