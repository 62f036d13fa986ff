-- One-row summary of the campaign and free-bet catalogues.
WITH c AS (
  SELECT CAST(count(*) AS BIGINT) AS total_campaigns,
         CAST(count(*) FILTER (WHERE coalesce(CASE WHEN campaignstatusid IS NOT NULL THEN campaignstatusid = 1
                                                   ELSE lower(trim(campaignstatus)) = 'active' END, false)) AS BIGINT) AS active_campaigns,
         CAST(count(DISTINCT CASE WHEN lower(bonustype) LIKE '%first%' AND lower(bonustype) LIKE '%deposit%'
                                  THEN campaignid END) AS BIGINT) AS first_deposit_campaigns
  FROM campaigns),
f AS (
  SELECT CAST(count(*) AS BIGINT) AS total_freebets,
         CAST(count(*) FILTER (WHERE freebetstatusid = 1) AS BIGINT) AS active_freebets,
         coalesce(CAST(sum(coalesce(amount, 0)) AS DOUBLE), 0.0) AS total_freebet_amount
  FROM freebets)
SELECT * FROM c CROSS JOIN f
