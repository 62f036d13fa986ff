-- Daily commissions, stake and winnings over all commission rows.
SELECT CAST(creationdate AS DATE) AS date, CAST(sum(coalesce(commissions, 0)) AS DOUBLE) AS commissions,
       CAST(sum(coalesce(stake, 0)) AS DOUBLE) AS stake, CAST(sum(coalesce(winnings, 0)) AS DOUBLE) AS winnings
FROM commissions WHERE creationdate IS NOT NULL GROUP BY 1
