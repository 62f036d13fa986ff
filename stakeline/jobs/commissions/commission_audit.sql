-- Every commission with its reported stake and what the agent's accounts played in its period.
WITH RECURSIVE slips AS (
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
play AS (
  SELECT userid, 'sport' AS product, paymentdate AS t, coalesce(stake, 0) AS stake, coalesce(stake, 0) - coalesce(winnings, 0) AS ggr
  FROM slips WHERE betslipstatus = 'Paid - Closed' AND paymentdate IS NOT NULL
  UNION ALL SELECT userid, 'casino', placementdate, coalesce(stake, 0), coalesce(stake, 0) - coalesce(winnings, 0)
  FROM rounds WHERE placementdate IS NOT NULL),
links AS (SELECT DISTINCT parentid AS top, userid FROM hierarchy WHERE parentid <> userid),
below AS (SELECT top, userid, true AS direct FROM links UNION SELECT l.top, b.userid, false FROM below b JOIN links l ON l.userid = b.top),
accounts AS (SELECT top, userid, bool_or(direct) AS direct FROM below WHERE top <> userid GROUP BY 1, 2),
found AS (
  SELECT source_view, commissionid, count(DISTINCT p.userid) AS n, sum(p.stake) AS s, sum(ggr) AS g
  FROM commissions c JOIN accounts a ON a.top = c.userid AND (direct OR source_view LIKE '%network')
  JOIN play p ON p.userid = a.userid AND source_view LIKE product || '%' AND t BETWEEN datestart AND dateend GROUP BY 1, 2)
SELECT source_view, commissionid, userid AS agent_id, CAST(coalesce(n, 0) AS BIGINT) AS players,
       CAST(coalesce(CASE WHEN source_view = 'casino_network' THEN played ELSE stake END, 0) AS DOUBLE) AS stake_reported,
       CAST(coalesce(s, 0) AS DOUBLE) AS stake_found,
       CAST(coalesce(CASE WHEN source_view = 'casino_network' THEN played ELSE stake END, 0) - coalesce(s, 0) AS DOUBLE) AS stake_gap,
       CAST(coalesce(g, 0) AS DOUBLE) AS ggr_found, CAST(coalesce(commissions, 0) AS DOUBLE) AS commissions
FROM commissions LEFT JOIN found USING (source_view, commissionid)
