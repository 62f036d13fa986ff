-- Per insert day and campaign: count, users and amount of spend bonuses (current status 2 or 5), with a flag
-- for first-deposit campaigns; bonuses without a campaign form a null campaign group.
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
  WHERE lower(bonustype) LIKE '%first%' AND lower(bonustype) LIKE '%deposit%' AND campaignid IS NOT NULL)
SELECT CAST(insertdate AS DATE) AS date, campaignid,
       coalesce(campaignid IN (SELECT campaignid FROM fdc), false) AS is_first_deposit,
       CAST(count(*) AS BIGINT) AS bonus_count, CAST(count(DISTINCT userid) AS BIGINT) AS bonus_users,
       CAST(sum(coalesce(amount, 0)) AS DOUBLE) AS bonus_amount
FROM spend WHERE insertdate IS NOT NULL GROUP BY 1, 2
