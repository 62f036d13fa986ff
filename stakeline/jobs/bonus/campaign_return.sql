-- Revenue of each campaign's players 30 days before and from their first bonus, and the bonuses' cost.
WITH slips AS (
  SELECT * FROM betslips QUALIFY row_number() OVER (
    PARTITION BY betslipid
    ORDER BY __cursor__ DESC NULLS LAST, dateversion DESC NULLS LAST, detaildateversion DESC NULLS LAST, paymentdate DESC NULLS LAST,
             placementdate DESC NULLS LAST, betslipstatus DESC NULLS LAST, outcometype DESC NULLS LAST, stake DESC NULLS LAST,
             winnings DESC NULLS LAST, userid DESC NULLS LAST, betsliptype DESC NULLS LAST) = 1),
rounds AS (
  SELECT * FROM casino_play QUALIFY row_number() OVER (
    PARTITION BY casinoid
    ORDER BY __cursor__ DESC NULLS LAST, insertdate DESC NULLS LAST, placementdate DESC NULLS LAST, stake DESC NULLS LAST,
             winnings DESC NULLS LAST, betsnumber DESC NULLS LAST, userid DESC NULLS LAST) = 1),
spend AS (
  SELECT campaignid, userid, CAST(insertdate AS DATE) AS date, coalesce(amount, 0) AS amount FROM (
    SELECT * FROM bonus_grants QUALIFY row_number() OVER (
      PARTITION BY bonusid
      ORDER BY __cursor__ DESC NULLS LAST, dateversion DESC NULLS LAST, insertdate DESC NULLS LAST, bonusstatusid DESC NULLS LAST,
               bonusstatus DESC NULLS LAST, amount DESC NULLS LAST, userid DESC NULLS LAST, campaignid DESC NULLS LAST) = 1)
  WHERE bonusstatusid IN (2, 5) AND insertdate IS NOT NULL AND campaignid IS NOT NULL),
members AS (SELECT campaignid, userid, min(date) AS first, min(date) + 29 > DATE '2024-06-30' AS running FROM spend GROUP BY 1, 2),
revenue AS (
  SELECT userid, CAST(paymentdate AS DATE) AS date, coalesce(stake, 0) - coalesce(winnings, 0) AS ggr FROM slips WHERE betslipstatus = 'Paid - Closed'
  UNION ALL SELECT userid, CAST(placementdate AS DATE), coalesce(stake, 0) - coalesce(winnings, 0) FROM rounds),
cost AS (
  SELECT campaignid, sum(amount) AS x FROM spend JOIN members USING (campaignid, userid) WHERE NOT running AND date <= first + 29 GROUP BY 1),
earned AS (
  SELECT campaignid, sum(ggr) FILTER (WHERE date < first) AS b, sum(ggr) FILTER (WHERE date >= first) AS a
  FROM members JOIN revenue USING (userid) WHERE NOT running AND date BETWEEN first - 30 AND first + 29 GROUP BY 1),
sizes AS (SELECT campaignid, count(*) FILTER (WHERE NOT running) AS p, count(*) FILTER (WHERE running) AS r FROM members GROUP BY 1)
SELECT campaignid, CAST(coalesce(p, 0) AS BIGINT) AS players, CAST(coalesce(r, 0) AS BIGINT) AS running, CAST(coalesce(x, 0) AS DOUBLE) AS bonus_cost,
       CAST(coalesce(b, 0) AS DOUBLE) AS ggr_before, CAST(coalesce(a, 0) AS DOUBLE) AS ggr_after,
       CAST(coalesce(a, 0) - coalesce(b, 0) - coalesce(x, 0) AS DOUBLE) AS net_return
FROM campaigns LEFT JOIN sizes USING (campaignid) LEFT JOIN cost USING (campaignid) LEFT JOIN earned USING (campaignid)
