-- Absolute volume, count and average amount of current transfers per reason id (null is its own group).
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
    FROM transfers) WHERE rn = 1)
SELECT CAST(reasonid AS INTEGER) AS reasonid, CAST(sum(abs(coalesce(amount, 0))) AS DOUBLE) AS amount,
       CAST(count(*) AS BIGINT) AS count,
       CAST(sum(abs(coalesce(amount, 0))) AS DOUBLE) / count(*) AS avg_amount
FROM cur GROUP BY 1
