-- Every campaign with distinct users and amount of its spend bonuses.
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
g AS (SELECT campaignid, count(DISTINCT userid) AS u, sum(coalesce(amount, 0)) AS a
      FROM spend WHERE campaignid IS NOT NULL GROUP BY 1)
SELECT c.*, CAST(coalesce(u, 0) AS BIGINT) AS users_enrolled, coalesce(CAST(a AS DOUBLE), 0.0) AS total_paid
FROM campaigns c LEFT JOIN g ON c.campaignid = g.campaignid
