-- Total, sport and casino commissions and distinct agents.
SELECT coalesce(CAST(sum(coalesce(commissions, 0)) AS DOUBLE), 0.0) AS total_commissions,
       coalesce(CAST(sum(CASE WHEN source_view LIKE 'sport%' THEN coalesce(commissions, 0) ELSE 0 END) AS DOUBLE), 0.0) AS sport_commissions,
       coalesce(CAST(sum(CASE WHEN source_view LIKE 'casino%' THEN coalesce(commissions, 0) ELSE 0 END) AS DOUBLE), 0.0) AS casino_commissions,
       CAST(count(DISTINCT userid) AS BIGINT) AS total_agents
FROM commissions
