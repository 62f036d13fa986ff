-- Daily credited amount, count and users of spend bonuses, with the first-deposit campaign share.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY bonusid
      ORDER BY __cursor__ DESC NULLS LAST, dateversion DESC NULLS LAST, insertdate DESC NULLS LAST,
               bonusstatusid DESC NULLS LAST, bonusstatus DESC NULLS LAST, amount DESC NULLS LAST,
               userid DESC NULLS LAST, campaignid DESC NULLS LAST, mastercampaignid DESC NULLS LAST,
               currencyexchangeid DESC NULLS LAST, currencyid DESC NULLS LAST, manual DESC NULLS LAST,
               calculationbaseamount DESC NULLS LAST, expirydate DESC NULLS LAST) AS rn
    FROM bonus_grants) WHERE rn = 1),
spend AS (SELECT * FROM cur WHERE bonusstatusid IN (2, 5)),
fdc AS (
  SELECT DISTINCT campaignid FROM campaigns
  WHERE lower(bonustype) LIKE '%first%' AND lower(bonustype) LIKE '%deposit%' AND campaignid IS NOT NULL),
s AS (SELECT *, campaignid IN (SELECT campaignid FROM fdc) AS fd FROM spend WHERE insertdate IS NOT NULL)
SELECT CAST(insertdate AS DATE) AS date, CAST(sum(coalesce(amount, 0)) AS DOUBLE) AS bonus_credited,
       CAST(count(*) AS BIGINT) AS bonus_count, CAST(count(DISTINCT userid) AS BIGINT) AS unique_bonus_users,
       CAST(count(*) FILTER (WHERE fd) AS BIGINT) AS first_deposit_bonus_count,
       CAST(count(DISTINCT CASE WHEN fd THEN userid END) AS BIGINT) AS first_deposit_bonus_users,
       CAST(sum(CASE WHEN fd THEN coalesce(amount, 0) ELSE 0 END) AS DOUBLE) AS first_deposit_bonus_amount
FROM s GROUP BY 1
