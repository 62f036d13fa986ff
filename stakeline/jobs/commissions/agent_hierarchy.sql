-- Agents by role with their direct players, the stake of these and the agents' own commissions.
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
play AS (
  SELECT userid, 'sport' AS product, paymentdate AS t, coalesce(stake, 0) AS stake, coalesce(stake, 0) - coalesce(winnings, 0) AS ggr
  FROM slips WHERE betslipstatus = 'Paid - Closed' AND paymentdate IS NOT NULL
  UNION ALL SELECT userid, 'casino', placementdate, coalesce(stake, 0), coalesce(stake, 0) - coalesce(winnings, 0)
  FROM rounds WHERE placementdate IS NOT NULL),
roles AS (SELECT userid, lower(trim(role)) AS role, parentid FROM hierarchy),
direct AS (
  SELECT parentid AS agent_id, count(*) AS n, sum(s) AS stake
  FROM roles LEFT JOIN (SELECT userid, sum(stake) AS s FROM play GROUP BY 1) USING (userid)
  WHERE role = 'player' AND parentid <> userid GROUP BY 1),
earned AS (
  SELECT userid AS agent_id, sum(commissions) FILTER (WHERE source_view LIKE '%direct') AS d, sum(commissions) FILTER (WHERE source_view LIKE '%network') AS w
  FROM commissions GROUP BY 1),
agents AS (
  SELECT r.userid AS agent_id, CASE role WHEN 'master agent' THEN 'Master Agent' ELSE 'Sub-Agent' END AS role_level, coalesce(n, 0) AS n, stake, d, w
  FROM roles r LEFT JOIN direct ON direct.agent_id = r.userid LEFT JOIN earned ON earned.agent_id = r.userid WHERE role IN ('master agent', 'sub-agent'))
SELECT agent_id, role_level, CAST(count(*) OVER (PARTITION BY role_level) AS BIGINT) AS level_agents, CAST(avg(n) OVER () AS DOUBLE) AS players_per_agent,
       CAST(n AS BIGINT) AS direct_players, CAST(coalesce(stake, 0) AS DOUBLE) AS direct_stake, CAST(coalesce(d, 0) AS DOUBLE) AS direct_commissions,
       CAST(coalesce(w, 0) AS DOUBLE) AS network_commissions
FROM agents
