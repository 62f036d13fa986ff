-- Distinct bettors over the trailing 30 days for every day between the first and last placement day (brute-force range join).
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
pd AS (SELECT DISTINCT userid, CAST(placementdate AS DATE) AS d FROM cur WHERE placementdate IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series((SELECT min(d) FROM pd), (SELECT max(d) FROM pd), INTERVAL 1 DAY)) AS DATE) AS date)
SELECT cal.date, CAST(count(DISTINCT pd.userid) AS BIGINT) AS active
FROM cal LEFT JOIN pd ON pd.d BETWEEN cal.date - INTERVAL 29 DAY AND cal.date
GROUP BY cal.date
