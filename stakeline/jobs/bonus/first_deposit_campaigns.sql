-- Campaigns whose bonus type mentions both 'first' and 'deposit'.
SELECT DISTINCT campaignid FROM campaigns
WHERE lower(bonustype) LIKE '%first%' AND lower(bonustype) LIKE '%deposit%' AND campaignid IS NOT NULL
