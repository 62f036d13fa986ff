-- Days of March 2024 with bonus data against its calendar days.
WITH bon_cur AS (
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
  FROM bon_s GROUP BY 1)
SELECT CAST(count(DISTINCT date) AS BIGINT) AS covered_days, CAST(31 AS BIGINT) AS total_days
FROM bd WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
