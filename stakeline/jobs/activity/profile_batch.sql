-- Rows, distinct keys and cursor span of the betslip log.
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT betslipid) AS BIGINT) AS distinct_keys,
       CAST(count(__cursor__) AS BIGINT) AS non_null_ts, min(__cursor__) AS min_ts, max(__cursor__) AS max_ts
FROM betslips
